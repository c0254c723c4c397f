"""Spatial join of points to configured bounding boxes, using an equi-join on grid cells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
)

from cardsieve.functions.geo import cell_index, in_box
from cardsieve.operators.keyed import broadcast_or_shuffle_join
from cardsieve.operators.shaping import alias_columns
from cardsieve.rules import DEFAULT_SCORING_RULE, ScoringRule
from cardsieve.schemas import ZONE_BOX

CELLS_PER_DEGREE = 1


def _clamped_cell_index(coordinate_col: str, limit: int) -> Column:
    """Return a coordinate's grid cell, clamping it first as boxes may exceed the valid range."""
    return cell_index(
        least(greatest(coordinate_col, lit(-limit)), lit(limit)), CELLS_PER_DEGREE
    )


def is_inverted() -> Column:
    """Return whether a box has a minimum above its maximum, which makes it empty."""
    return expr("lat_min > lat_max OR lon_min > lon_max")


def with_containing_boxes(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Add `boxes`: the boxes containing each point, sorted by `box_id` (null or empty if none).

    Boxes are indexed by the grid cells they overlap, and each point is tested only against the
    boxes in its cell. The join does not fan out, so it needs no regrouping and supports streaming.
    """
    cell_ranges = boxes.filter(~is_inverted()).select(
        *alias_columns(
            box=struct(*ZONE_BOX.names),
            lat_cells=sequence(
                _clamped_cell_index("lat_min", 90), _clamped_cell_index("lat_max", 90)
            ),
            lon_cells=sequence(
                _clamped_cell_index("lon_min", 180), _clamped_cell_index("lon_max", 180)
            ),
        )
    )
    box_cells = cell_ranges.withColumn("_lat_cell", explode("lat_cells")).withColumn(
        "_lon_cell", explode("lon_cells")
    )
    cell_keys = {
        "_lat_cell": _clamped_cell_index("lat", 90),
        "_lon_cell": _clamped_cell_index("lon", 180),
    }
    grid = box_cells.groupBy(*cell_keys).agg(
        sort_array(collect_list("box")).alias("boxes")
    )
    joined = broadcast_or_shuffle_join(
        points.withColumns(cell_keys), grid, list(cell_keys), "left", box_cells.count()
    )
    containing_boxes = F.filter(
        "boxes", lambda box: in_box(col("lat"), col("lon"), box)
    )
    return joined.select(*points.columns, containing_boxes.alias("boxes"))


def assign_configured_zone(
    points: DataFrame, boxes: DataFrame, scoring: ScoringRule = DEFAULT_SCORING_RULE
) -> DataFrame:
    """Set `box_id`, `risk_zone` and `base_score` from the containing box with the lowest id."""
    matched = with_containing_boxes(points, boxes).withColumn("_box", get("boxes", 0))
    zoned = matched.withColumns(
        {
            "box_id": col("_box.box_id"),
            "risk_zone": coalesce("_box.risk_zone", lit(scoring.default_zone)),
            "base_score": coalesce("_box.base_score", lit(scoring.default_score)),
        }
    )
    return zoned.drop("boxes", "_box")
