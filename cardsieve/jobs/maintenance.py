"""Table maintenance jobs: merging staged rows, compaction and rescoring."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    input_file_name,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from cardsieve.operators.conformance import (
    check_schema,
    get_valid_rows,
    get_invalid_rows,
)
from cardsieve.operators.geofences import assign_configured_zone
from cardsieve.operators.keyed import lookup_join, prefilter_by_keys
from cardsieve.operators.pruning import in_hours_of
from cardsieve.operators.scoring import risk_score
from cardsieve.operators.shaping import alias_columns
from cardsieve.operators.silver import get_latest_versions, to_silver, with_event_date
from cardsieve.schemas import BIGINT, SILVER_ROW, STRING, extend_schema
from cardsieve.session import cached, run_concurrently
from cardsieve.sources.lake import Lake, write_silver
from cardsieve.sources.tables import Table
from cardsieve.sources.workspace import Workspace

ROW_KEY_COLUMNS = ("message_id", "tx_id", "window_start")


def enforce_schema(
    staged_df: DataFrame, target: Table, quarantine: Table, load_id: str
) -> None:
    """Append staged rows that match the Silver schema to `target`, and the rest to `quarantine`."""
    with cached(check_schema(staged_df, SILVER_ROW)) as checked_df:
        run_concurrently(
            target.spark,
            lambda: target.append_once(get_valid_rows(checked_df), load_id),
            lambda: quarantine.append_once(get_invalid_rows(checked_df), load_id),
        )


def _with_row_key(df: DataFrame) -> DataFrame:
    """Add the composite row key as `identity`. A struct makes joins on `message_id` null-safe."""
    return df.withColumn("identity", struct(*ROW_KEY_COLUMNS))


def _count_by_row_key(silver_df: DataFrame, count_col: str) -> DataFrame:
    """Count the rows for each row key."""
    return _with_row_key(silver_df).groupBy("identity").agg(count("*").alias(count_col))


def find_candidate_matches(silver: Table, candidates_df: DataFrame) -> DataFrame:
    """Return the Silver rows that match a candidate's row key, possibly with false positives.

    The event date is not part of the row key, so the scan is pruned by `window_start` instead.
    """
    pruned_df = silver.read().filter(in_hours_of(candidates_df, "window_start"))
    return prefilter_by_keys(pruned_df, candidates_df, ROW_KEY_COLUMNS)


def merge_staged(lake: Lake, staged_df: DataFrame, load_id: str) -> DataFrame:
    """Deduplicate untyped staged rows, insert new ones into Silver and quarantine malformed ones.

    Returns each `row_id` with its `outcome` (`rejected`, `already_stored`, `duplicate` or
    `inserted`), its `event_date`, and the `stored_copies` of its row key after the merge.
    """
    workspace = Workspace(lake.spark, "merge")
    checked_df = workspace.materialize(check_schema(staged_df, SILVER_ROW))
    candidates_df = _with_row_key(get_valid_rows(checked_df))

    stored_counts_df = _count_by_row_key(
        find_candidate_matches(lake.silver, candidates_df), "stored_copies"
    )
    first_rows_df = candidates_df.groupBy("identity").agg(
        F.min("row_id").alias("first_row")
    )
    outcome = (
        when(isnotnull("stored_copies"), "already_stored")
        .when(col("row_id") > col("first_row"), "duplicate")
        .otherwise("inserted")
    )
    joined_df = lookup_join(
        candidates_df,
        first_rows_df.join(stored_counts_df, "identity", "left"),
        ["identity"],
    )
    outcomes_df = workspace.materialize(
        joined_df.select(
            "row_id", *SILVER_ROW.names, "stored_copies", outcome.alias("outcome")
        )
    )
    run_concurrently(
        lake.spark,
        lambda: lake.quarantine.append_once(get_invalid_rows(checked_df), load_id),
        lambda: write_silver(
            lake.silver, outcomes_df.filter("outcome = 'inserted'"), load_id
        ),
    )

    added_counts_df = _count_by_row_key(lake.silver.read_load(load_id), "added_copies")
    merged_df = lookup_join(
        _with_row_key(with_event_date(outcomes_df)),
        added_counts_df,
        ["identity"],
        "left",
    )
    rejected_df = get_invalid_rows(checked_df).select(
        "row_id", lit("rejected").alias("outcome")
    )
    stored_copies = coalesce("stored_copies", "added_copies").alias("stored_copies")
    report_df = merged_df.select("row_id", "outcome", "event_date", stored_copies)
    return report_df.unionByName(rejected_df, allowMissingColumns=True)


def compact_silver(silver_df: DataFrame, target: Table) -> DataFrame:
    """Compact Silver into clustered files, dropping superseded rows, and return daily metrics.

    The output goes to a new table, so an interrupted run cannot corrupt the source table.
    """
    target.create(to_silver(get_latest_versions(silver_df)))
    source_by_date = with_event_date(silver_df).groupBy("event_date")
    before_counts_df = source_by_date.agg(count("*").alias("rows_before"))
    target_by_date = target.read().groupBy("event_date")
    metrics = alias_columns(
        rows_after=count("*"),
        window_count_sum=coalesce(F.sum("window_tx_count"), lit(0)),
        null_counts=count_if(isnull("window_tx_count")),
    )
    return before_counts_df.join(target_by_date.agg(*metrics), "event_date", "left")


def compact_bronze(bronze: Table, target: Table) -> DataFrame:
    """Compact all Bronze rows into `target`, and return each date's `row_count` and `files`.

    Streaming writes one folder per micro-batch, and each file spans the full ingestion id range.
    Compacted files hold non-overlapping id ranges, so a lookup reads only one file per date.
    """
    target.create(bronze.read())
    files_df = target.read().select("publish_date", input_file_name().alias("file"))
    metrics = alias_columns(row_count=count("*"), files=count_distinct("file"))
    return files_df.groupBy("publish_date").agg(*metrics)


def rescore_silver(
    silver_df: DataFrame, geofences_df: DataFrame, target: Table
) -> DataFrame:
    """Rescore Silver against `geofences_df` into a new table, and report zone and score changes.

    The new files also store each row's `old_zone` and `old_score`, which are not in the Silver
    schema. The report reads those columns, so the source is matched to the geofences only once.
    """
    schema = extend_schema(target.layout.schema, old_zone=STRING, old_score=BIGINT)
    annotated_table = Table(
        target.spark, target.folder.path, replace(target.layout, schema=schema)
    )
    clustered_df = target.cluster(to_silver(silver_df))
    renamed_df = clustered_df.withColumnsRenamed(
        {"risk_zone": "old_zone", "risk_score": "old_score"}
    )
    annotated_table.create(
        risk_score(assign_configured_zone(renamed_df, geofences_df)), shuffle=False
    )
    delta = col("risk_score") - col("old_score")
    metrics = alias_columns(
        row_count=count("*"),
        rescored_rows=count_if(delta != 0),
        score_change=F.sum(delta),
    )
    rescored_df = annotated_table.read().withColumnRenamed("risk_zone", "new_zone")
    return rescored_df.groupBy("event_date", "old_zone", "new_zone").agg(*metrics)
