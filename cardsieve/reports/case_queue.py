"""Analyst review queue that combines all fraud signals into one case per card and day."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    desc,
    flatten,
    lit,
    row_number,
    size,
    sort_array,
    spark_partition_id,
)

from cardsieve.functions.money import exact_sum
from cardsieve.functions.times import utc_date
from cardsieve.operators.keyed import distinct_transactions
from cardsieve.operators.scoring import score
from cardsieve.operators.shaping import alias_columns
from cardsieve.operators.velocity import filter_burst_rows
from cardsieve.reports import detection
from cardsieve.sources.workspace import Workspace


def _collect_fraud_signals(transactions: DataFrame) -> DataFrame:
    """Return each flagged message with the names of the rules it triggered in `signals`."""
    publish_times = distinct_transactions(transactions, "card_id", "publish_time")
    flagged_by_signal = {
        "double_charge": detection.double_charges(transactions),
        "probe": detection.card_testing_probes(transactions),
        "spike": detection.amount_spikes(transactions),
        "travel": detection.impossible_travel(transactions),
        "velocity": filter_burst_rows(publish_times),
        "zone": score(transactions).filter("is_flagged"),
    }
    signal_dfs = (
        df.select("message_id", lit(name)) for name, df in flagged_by_signal.items()
    )
    signals = reduce(DataFrame.union, signal_dfs).toDF("message_id", "signal")
    return signals.groupBy("message_id").agg(collect_set("signal").alias("signals"))


def _rank_daily_cases(cases: DataFrame) -> DataFrame:
    """Rank cases within each day, range-partitioning them so no task sorts a whole day."""
    workspace = Workspace(cases.sparkSession, "cases")
    sort_cols = [size("signals").desc(), desc("amount_at_risk"), "card_id"]
    repartitioned = workspace.materialize(cases).repartitionByRange(
        "case_date", *sort_cols
    )
    with_partition_id = workspace.materialize(
        repartitioned.withColumn("range", spark_partition_id())
    )
    keys = ["case_date", "range"]
    offset = F.sum("count").over(
        Window.partitionBy("case_date").orderBy("range")
    ) - col("count")
    offsets = (
        with_partition_id.groupBy(*keys).count().select(*keys, offset.alias("before"))
    )
    local_rank = row_number().over(Window.partitionBy(*keys).orderBy(*sort_cols))
    return with_partition_id.join(offsets, keys).withColumn(
        "place", col("before") + local_rank
    )


def daily_case_queue(transactions: DataFrame) -> DataFrame:
    """Build one case per publish date and flagged card, ranked by signal count, then amount."""
    payments = distinct_transactions(
        score(transactions),
        "card_id",
        "amount",
        "risk_score",
        case_date=utc_date("publish_time"),
    )
    metrics = {
        "signals": sort_array(array_distinct(flatten(collect_set("signals")))),
        "transactions": count("*"),
        "amount_at_risk": exact_sum(),
        "max_risk_score": F.max("risk_score"),
    }
    flagged = payments.join(_collect_fraud_signals(transactions), "message_id")
    cases = flagged.groupBy("case_date", "card_id").agg(*alias_columns(**metrics))
    return _rank_daily_cases(cases).select("case_date", "card_id", "place", *metrics)
