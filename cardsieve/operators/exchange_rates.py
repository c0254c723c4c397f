"""Exchange rate lookup using an as-of join implemented as an equi-join on currency and day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lead,
    least,
    lit,
    max_by,
    sequence,
    sort_array,
    struct,
    when,
)

from cardsieve.functions.times import DAY, interval_index
from cardsieve.operators.keyed import broadcast_or_shuffle_join

BASE_CURRENCY = "CAD"


def _rates_by_day(rates: DataFrame, last_day: int) -> DataFrame:
    """Explode each rate into one row per day that its validity period overlaps, up to `last_day`."""
    next_valid_from = lead("valid_from").over(
        Window.partitionBy("currency").orderBy("valid_from")
    )
    end_day = coalesce(interval_index(next_valid_from, DAY), lit(last_day))
    return (
        rates.groupBy("currency", "valid_from")
        .agg(max_by("cad_rate", "rate_id").alias("cad_rate"))
        .withColumn("_until", end_day)
        .withColumn(
            "_day", explode(sequence(interval_index("valid_from", DAY), "_until"))
        )
    )


def with_cad_rate(
    df: DataFrame, rates: DataFrame, timestamp_col: str = "event_timestamp"
) -> DataFrame:
    """Add `cad_rate`: the latest known rate for the row's currency as of its timestamp, or null.

    If rates share a `valid_from`, the highest `rate_id` is used as the latest correction. Each row
    is joined to a small array of that day's rates, so the join neither fans out nor sorts the rows.
    """
    valid_rates = rates.filter("cad_rate IS NOT NULL")
    last_day = valid_rates.agg(F.max(interval_index("valid_from", DAY))).first()[0] or 0
    daily_rates = _rates_by_day(valid_rates, last_day)
    rates_desc = sort_array(collect_list(struct("valid_from", "cad_rate")), asc=False)
    rate_lookup = daily_rates.groupBy("currency", "_day").agg(
        rates_desc.alias("_rates")
    )

    keyed_df = df.withColumn(
        "_day", least(interval_index(timestamp_col, DAY), lit(last_day))
    )
    joined = broadcast_or_shuffle_join(
        keyed_df, rate_lookup, ["currency", "_day"], "left", daily_rates.count()
    )
    latest_rate = get(
        F.filter("_rates", lambda rate: rate.valid_from <= col(timestamp_col)), 0
    ).cad_rate
    identity_rate = lit(1).cast(rates.schema["cad_rate"].dataType)
    rate = when(col("currency") == BASE_CURRENCY, identity_rate).otherwise(latest_rate)
    return joined.select(*df.columns, rate.alias("cad_rate"))
