"""Risk zones, scores and flags. All are projections, so they work in batch and streaming."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, least, lit

from cardsieve.functions.choices import first_match
from cardsieve.functions.geo import in_box
from cardsieve.rules import (
    FLAGGED_SCORE,
    FLAGGED_ZONES,
    DEFAULT_SCORING_RULE,
    ScoringRule,
)


def flagged_by_zone() -> Column:
    """Return whether a row is in an elevated risk zone, the default definition of "flagged"."""
    return col("risk_zone").isin(*FLAGGED_ZONES)


def flagged_by_score() -> Column:
    """Return whether a row's risk score meets the flagging threshold."""
    return col("risk_score") >= FLAGGED_SCORE


def assign_risk_zone(
    df: DataFrame, rule: ScoringRule = DEFAULT_SCORING_RULE
) -> DataFrame:
    """Add `risk_zone` and `base_score` from the first bounding box containing the row's location.

    For too many boxes to inline in one expression, see `geofences.assign_configured_zone`.
    """
    lat, lon = col("lat"), col("lon")
    box_conditions = [(in_box(lat, lon, box), box) for box in rule.boxes]
    zone = first_match(
        ((inside, box.risk_zone) for inside, box in box_conditions), rule.default_zone
    )
    base_score = first_match(
        ((inside, box.base_score) for inside, box in box_conditions), rule.default_score
    )
    return df.withColumns({"risk_zone": zone, "base_score": base_score.cast("bigint")})


def risk_score(
    zoned_df: DataFrame, rule: ScoringRule = DEFAULT_SCORING_RULE
) -> DataFrame:
    """Add `amount_bonus` and `risk_score`, ignoring the currency.

    The amount is truncated first, since decimal division would round 499.999999999 up to a step.
    """
    steps = floor(col("amount").cast("bigint") / rule.amount_step)
    bonus = least(steps * rule.step_points, lit(rule.max_bonus))
    total = least(col("base_score") + bonus, lit(rule.max_score))
    return zoned_df.withColumns({"amount_bonus": bonus, "risk_score": total})


def flag_transactions(
    scored_df: DataFrame, by: Literal["zone", "score"] = "zone"
) -> DataFrame:
    """Add `is_flagged` based on the risk zone or the risk score."""
    conditions = {"zone": flagged_by_zone, "score": flagged_by_score}
    if by not in conditions:
        raise ValueError(f"by must be 'zone' or 'score', not {by!r}")
    return scored_df.withColumn("is_flagged", conditions[by]())


def score(df: DataFrame, rule: ScoringRule = DEFAULT_SCORING_RULE) -> DataFrame:
    """Add `risk_zone`, `base_score`, `amount_bonus`, `risk_score` and `is_flagged`."""
    return flag_transactions(risk_score(assign_risk_zone(df, rule), rule))
