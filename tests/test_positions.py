"""Tests for global row numbering across multiple partitions."""

import pytest
from pyspark.sql.functions import asc_nulls_last

from cardsieve.operators.ranks import with_position
from cardsieve.session import defaults_applied
from tests.builders import get_physical_plan

NAMES = (
    [f"name-{n}" for n in range(200)] + ["tie"] * 100 + ["", "Z", "é", "\uffff", "😀"]
)


@pytest.mark.parametrize(
    "names, nulls", [(NAMES, 2), ([], 0)], ids=["ties and nulls", "empty"]
)
def test_positions_follow_sort_order_without_gaps(spark, names, nulls):
    df = spark.createDataFrame(
        [(name,) for name in [None] * nulls + names], "name string"
    )
    with defaults_applied(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = with_position(df, asc_nulls_last("name"), "position")
    actual = sorted((position, name) for name, position in numbered_df.collect())
    assert actual == list(enumerate(sorted(names) + [None] * nulls))
    assert "SinglePartition" not in get_physical_plan(numbered_df)
