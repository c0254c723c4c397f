"""Fixtures that exercise large-scale code paths on small corpora."""

import pytest

from cardsieve.session import defaults_applied


@pytest.fixture
def many_small_batches(spark):
    """Disable shuffle partition coalescing and limit Arrow batches to three rows."""
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    with defaults_applied(spark, conf):
        yield


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable broadcast joins for all lookups."""
    monkeypatch.setattr("cardsieve.operators.keyed.MAX_BROADCAST_ROWS", -1)
    with defaults_applied(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
