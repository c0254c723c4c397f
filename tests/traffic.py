"""Generate constant-rate test traffic. All cards, merchants and payments are synthetic."""

from datetime import datetime
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    conv,
    floor,
    format_string,
    get,
    lit,
    lpad,
    shiftrightunsigned,
    timestamp_micros,
    xxhash64,
)

from cardsieve.functions import ColumnOrName
from cardsieve.functions.choices import first_match
from cardsieve.functions.ids import deterministic_uuid
from cardsieve.functions.times import MICROS_PER_SECOND, epoch_micros
from cardsieve.operators.shaping import alias_columns
from cardsieve.rules import CURRENCIES, STANDARD_BOXES
from cardsieve.schemas import AMOUNT

# Fraction of payments sampled from each standard bounding box; the rest are sampled worldwide.
BOX_SHARES = (0.15, 0.08, 0.04, 0.03)
AMOUNT_RANGE = (1.0, 5000.0)


def uniform_draw(*cols: ColumnOrName) -> Column:
    """Hash `cols` to a double in [0, 1), so the value is independent of partitioning."""
    return shiftrightunsigned(xxhash64(*cols), 11) / 2**53


def generate_steady_arrivals(
    spark: SparkSession, count: int, rate: float, until: datetime
) -> DataFrame:
    """Generate `message_id` and `publish_time` for `count` messages at `rate` per second."""
    if rate <= 0:
        raise ValueError("rate must be positive")
    end_micros = epoch_micros(until)
    offset_micros = (col("id") * MICROS_PER_SECOND / rate).cast("bigint")
    return spark.range(count).select(
        concat_ws("-", lit(end_micros), "id").alias("message_id"),
        timestamp_micros(end_micros - offset_micros).alias("publish_time"),
    )


def generate_transactions(
    arrivals_df: DataFrame, seed: int = 0, num_cards: int = 10, num_merchants: int = 10
) -> DataFrame:
    """Generate one valid payment per `message_id` and `publish_time` in a batch or stream.

    Random values are derived from a hash of the seed and message ID, so the output is
    deterministic regardless of partitioning or retries.
    """

    def sample_uniform(salt: str, low: float = 0.0, high: float = 1.0) -> Column:
        return low + uniform_draw(lit(f"{seed}/{salt}"), "message_id") * (high - low)

    def sample_index(salt: str, num_choices: int) -> Column:
        return floor(sample_uniform(salt, high=num_choices))

    box_sample = sample_uniform("place")
    cumulative_shares = accumulate(BOX_SHARES)
    box_cases = [
        (box_sample < limit, box)
        for limit, box in zip(cumulative_shares, STANDARD_BOXES, strict=True)
    ]
    lat_cases = (
        (cond, sample_uniform("lat", box.lat_min, box.lat_max))
        for cond, box in box_cases
    )
    lon_cases = (
        (cond, sample_uniform("lon", box.lon_min, box.lon_max))
        for cond, box in box_cases
    )
    return arrivals_df.select(
        "message_id",
        *alias_columns(
            tx_id=deterministic_uuid(lit(seed), "message_id"),
            card_id=concat(
                lit("CARD-"),
                lpad(conv(sample_index("card", num_cards), 10, 36), 8, "0"),
            ),
            amount=F.round(sample_uniform("amount", *AMOUNT_RANGE), 2).cast(AMOUNT),
            currency=get(
                lit(list(CURRENCIES)),
                sample_index("currency", len(CURRENCIES)).cast("int"),
            ),
            merchant_id=format_string(
                "MERCH-%03d", 1 + sample_index("merchant", num_merchants)
            ),
            lat=first_match(lat_cases, sample_uniform("lat", -90.0, 90.0)),
            lon=first_match(lon_cases, sample_uniform("lon", -180.0, 180.0)),
            event_timestamp=col("publish_time"),
        ),
        "publish_time",
    )
