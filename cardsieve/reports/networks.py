"""Graph-based fraud reports over cards, merchants and locations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    monotonically_increasing_id,
)

from cardsieve.functions.geo import cell_index
from cardsieve.functions.money import exact_sum
from cardsieve.functions.times import HOUR, interval_index
from cardsieve.operators.graphs import connected_components
from cardsieve.operators.keyed import (
    distinct_transactions,
    lookup_join,
    broadcast_or_shuffle_join,
)
from cardsieve.operators.labels import filter_confirmed_fraud, with_fraud_flag
from cardsieve.operators.scoring import score
from cardsieve.operators.shaping import alias_columns
from cardsieve.operators.velocity import filter_burst_rows
from cardsieve.sources.workspace import Workspace

HOTSPOT_CELLS_PER_DEGREE = 2
# Cell ids are row-major. The stride exceeds the grid width, so neighbours never wrap across rows.
_CELLS_PER_ROW = 1_000
# Passes in one query plan reuse the edge shuffles, but longer plans are slow to optimise.
PASSES_PER_PLAN = 3


def fraud_rings(transactions: DataFrame) -> DataFrame:
    """Group cards into fraud rings, linking those with bursts at the same merchant and hour.

    Each card is linked to the minimum card id of its merchant and hour. This gives the same
    connected components as pairwise links, with only one edge per card in each group.
    """
    workspace = Workspace(transactions.sparkSession, "rings")
    deduped = distinct_transactions(
        transactions, "card_id", "merchant_id", "publish_time", "amount"
    )
    visits = workspace.materialize(
        filter_burst_rows(deduped)
        .groupBy(
            "card_id", "merchant_id", interval_index("publish_time", HOUR).alias("hour")
        )
        .agg(F.sum("amount").alias("amount"))
    )
    join_keys = ["merchant_id", "hour"]
    hubs = visits.groupBy(*join_keys).agg(F.min("card_id").alias("b"))
    edges = (
        lookup_join(visits, hubs, join_keys)
        .select(col("card_id").alias("a"), "b")
        .distinct()
    )
    rings = connected_components(edges, workspace).toDF("card_id", "ring_id")

    card_totals = visits.groupBy("card_id").agg(F.sum("amount").alias("amount"))
    members = workspace.materialize(rings.join(card_totals, "card_id"))
    ring_totals = members.groupBy("ring_id").agg(
        *alias_columns(ring_size=count("*"), ring_amount=exact_sum())
    )
    members_with_totals = lookup_join(members, ring_totals, ["ring_id"])
    return members_with_totals.select("card_id", "ring_id", "ring_size", "ring_amount")


def _find_hotspot_cells(transactions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the grid cells with at least two frauds and a fraud rate of at least 10%."""
    cell_columns = {
        axis: cell_index(col(axis), HOTSPOT_CELLS_PER_DEGREE) for axis in ("lat", "lon")
    }
    labelled = with_fraud_flag(score(transactions), reviews)
    counts = alias_columns(
        transactions=count("*"),
        frauds=count_if("is_fraud"),
        unflagged_frauds=count_if(col("is_fraud") & ~col("is_flagged")),
    )
    return (
        distinct_transactions(labelled, "is_fraud", "is_flagged", **cell_columns)
        .groupBy(*cell_columns)
        .agg(*counts)
        .filter("frauds >= 2 AND frauds * 10 >= transactions")
        .withColumn("node", col("lat") * _CELLS_PER_ROW + col("lon"))
    )


def fraud_hotspots(transactions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Merge adjacent grid cells with a high fraud rate into candidate regions for new geofences."""

    def to_degrees(cell: Column) -> Column:
        return (cell / HOTSPOT_CELLS_PER_DEGREE).cast("decimal(4, 1)")

    workspace = Workspace(transactions.sparkSession, "hotspots")
    hotspot_cells = workspace.materialize(_find_hotspot_cells(transactions, reviews))
    node = col("node")
    east_north_offsets = (1, _CELLS_PER_ROW - 1, _CELLS_PER_ROW, _CELLS_PER_ROW + 1)
    neighbours = explode(array(*(node + offset for offset in east_north_offsets)))
    candidate_edges = hotspot_cells.select(node.alias("a"), neighbours.alias("b"))
    edges = candidate_edges.join(hotspot_cells.select(node.alias("b")), "b")
    regions = hotspot_cells.join(connected_components(edges, workspace), "node", "left")
    aggregations = alias_columns(
        anchor_lat=to_degrees(F.min("lat")),
        anchor_lon=to_degrees(min_by("lon", node)),
        cells=count("*"),
        transactions=F.sum("transactions"),
        frauds=F.sum("frauds"),
        lat_min=to_degrees(F.min("lat")),
        lat_max=to_degrees(F.max("lat") + 1),
        lon_min=to_degrees(F.min("lon")),
        lon_max=to_degrees(F.max("lon") + 1),
        unflagged_frauds=F.sum("unflagged_frauds"),
    )
    region = coalesce("component", node).alias("region")
    return regions.groupBy(region).agg(*aggregations).drop("region")


def propagate_fraud_risk(
    transactions: DataFrame,
    reviews: DataFrame,
    passes: int = 10,
    seed_weight: float = 0.15,
) -> DataFrame:
    """Propagate risk from defrauded cards to their merchants and back for `passes` iterations.

    Nodes get numeric ids first, so the edge and risk rows read in every pass have a small, fixed
    width and the node count bounds the broadcast size. Edges are sorted by card, so map-side
    aggregation computes almost all of each card's mean before the shuffle.
    """
    if passes < 1:
        raise ValueError("at least one pass is required")
    workspace = Workspace(transactions.sparkSession, "propagation")
    pairs = workspace.materialize(
        transactions.select("card_id", "merchant_id").distinct()
    )
    seed_cards = filter_confirmed_fraud(transactions, reviews).select(
        "card_id", lit(1.0).alias("mark")
    )

    def count_neighbours(node_type: str) -> DataFrame:
        return pairs.groupBy(f"{node_type}_id").agg(count("*").alias("neighbours"))

    labelled_cards = (
        count_neighbours("card")
        .join(seed_cards.distinct(), "card_id", "left")
        .fillna({"mark": 0.0})
    )
    numeric_id = monotonically_increasing_id()
    cards = workspace.materialize(labelled_cards.withColumn("card", numeric_id))
    merchants = workspace.materialize(
        count_neighbours("merchant").withColumn("merchant", numeric_id)
    )
    indexed_pairs = lookup_join(
        lookup_join(pairs, cards, ["card_id"]), merchants, ["merchant_id"]
    )
    sorted_edges = indexed_pairs.select("card", "merchant", "mark").sort(
        "card", "merchant"
    )
    edges = workspace.materialize(sorted_edges)
    card_count = cards.count()
    merchant_count = merchants.count()

    mean_risk = avg("risk")
    weighted_risk = seed_weight * F.max("mark") + (1 - seed_weight) * mean_risk
    card_risk = cards.select("card", col("mark").alias("risk"))
    for iteration in range(1, passes + 1):
        card_contributions = broadcast_or_shuffle_join(
            edges, card_risk, ["card"], "inner", card_count
        )
        merchant_risk = card_contributions.groupBy("merchant").agg(
            mean_risk.alias("risk")
        )
        merchant_contributions = broadcast_or_shuffle_join(
            edges, merchant_risk, ["merchant"], "inner", merchant_count
        )
        card_risk = merchant_contributions.groupBy("card").agg(
            weighted_risk.alias("risk")
        )
        if iteration % PASSES_PER_PLAN == 0:
            card_risk = workspace.materialize(card_risk)

    def build_report(node_type: str, nodes: DataFrame, risks: DataFrame) -> DataFrame:
        id_columns = alias_columns(kind=lit(node_type), node_id=col(f"{node_type}_id"))
        return nodes.join(risks, node_type).select(*id_columns, "neighbours", "risk")

    return build_report("card", cards, card_risk).union(
        build_report("merchant", merchants, merchant_risk)
    )
