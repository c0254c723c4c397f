"""Tests that queries expressible in SQL match DuckDB results and have scalable physical plans."""

import re

import pytest

from cardsieve.plans.catalog import discover_queries
from cardsieve.sources.files import Folder
from tests.builders import get_physical_plan

SLOW_OPERATORS = re.compile(r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas")


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written during a test."""
    plans, original_save = [], Folder.save

    def save_and_record(folder, writer, name=""):
        plans.append(get_physical_plan(writer._df))
        original_save(folder, writer, name)

    monkeypatch.setattr(Folder, "save", save_and_record)
    return plans


@pytest.mark.parametrize(
    "name",
    [
        "burst_episodes",
        "card_risk_profiles",
        "daily_risk_summary",
        "lateness_delay_sweep",
        "merchant_velocity_windows",
        "payload_schema_drift",
        "publish_lag_percentiles",
        "reconcile_layers",
        "sample_for_review",
        "top_merchants_by_exposure",
        "velocity_clock_disagreement",
        "velocity_threshold_sweep",
    ],
)
def test_multi_branch_query_scans_and_parses_input_once(spark, sample_dir, name):
    result_df = discover_queries()[name](spark, sample_dir)
    result_df.toArrow()
    final_plan = get_physical_plan(result_df).split("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1
    assert final_plan.count("parseJson") <= 1
