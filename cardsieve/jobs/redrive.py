"""Republish repairable dead letters to the message bus."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, sha2, when

from cardsieve.functions.times import utc_date
from cardsieve.operators.dead_letters import (
    judge_repairs,
    repaired_payload,
    settle_repairs,
)
from cardsieve.operators.messages import as_messages
from cardsieve.schemas import DATE, DEAD_LETTER_LINE, extend_schema
from cardsieve.session import run_concurrently
from cardsieve.sources.bus import publish_messages
from cardsieve.sources.tables import TableLayout, Table
from cardsieve.sources.workspace import Workspace

# Remaining dead letters are stored as raw lines, whether or not they can be parsed.
REMAINING_LINES_LAYOUT = TableLayout(
    extend_schema(DEAD_LETTER_LINE, batch_date=DATE), ("batch_date",), ("line_id",)
)


def with_batch_date(lines_df: DataFrame) -> DataFrame:
    """Add `batch_date`, the partition column of `REMAINING_LINES_LAYOUT`."""
    return lines_df.withColumn("batch_date", utc_date("batch_start"))


def redrive_lines(
    lines_df: DataFrame, bus: str, remaining_table: Table, load_id: str
) -> DataFrame:
    """Publish each repaired payload once, and append all other lines to `remaining_table`.

    A recovered message's id is a hash of its payload, so the streaming job treats a rerun as a
    redelivery. Returns each `line_id` with its `outcome` and any recovered fields.
    """
    repairs_df = Workspace(remaining_table.spark, "redrive").materialize(
        judge_repairs(lines_df)
    )
    outcomes_df = settle_repairs(repairs_df)
    is_recovered = col("outcome") == "recovered"
    recovered_df = outcomes_df.filter(is_recovered).withColumns(
        {
            "message_id": concat(lit("redrive-"), sha2("original_payload", 256)),
            "publish_time": col("batch_start"),
        }
    )
    run_concurrently(
        remaining_table.spark,
        lambda: publish_messages(as_messages(recovered_df, repaired_payload()), bus),
        lambda: remaining_table.append_once(
            with_batch_date(outcomes_df.filter(~is_recovered)), load_id
        ),
    )
    detail_cols = ("tx_id", "card_id", "currency")
    recovered_details = (
        when(is_recovered, col(name)).alias(name) for name in detail_cols
    )
    return outcomes_df.select("line_id", "outcome", "error_code", *recovered_details)
