"""Connected components using iterative joins and aggregations."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from cardsieve.operators.keyed import lookup_join
from cardsieve.sources.workspace import Workspace


def _replace_with_parent(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace the node in `column` with its parent, if it has one."""
    lookup = parents.select("node", "parent").toDF(column, "_parent")
    joined = lookup_join(df, lookup, [column], "left")
    return joined.withColumn(column, coalesce("_parent", column)).drop("_parent")


def _choose_parents(edges: DataFrame, iteration: int) -> DataFrame:
    """Set each node's parent to the lowest-ranked node among itself and its neighbours.

    The first iteration ranks by id, which immediately contracts stars centred on their minimum
    node. Later iterations rank by a hash, which shortens any chain by a constant factor. Each hash
    is used twice in a row, so that a hub that has just acquired a low rank absorbs its neighbours.
    """

    def rank_key(node: str) -> Column:
        rank = xxhash64(lit((iteration + 1) // 2), node) if iteration else lit(0)
        return struct(rank.alias("rank"), col(node).alias("node"))

    endpoints = edges.select(
        least(rank_key("a"), rank_key("b")).alias("lower"),
        explode(array("a", "b")).alias("node"),
    )
    return endpoints.groupBy("node").agg(F.min("lower")["node"].alias("parent"))


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Label each `node` of the undirected edges `(a, b)` with the minimum id in its `component`.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): each iteration merges nodes into
    a neighbour and drops the resulting self-loops. The graph shrinks geometrically, regardless of
    its diameter, until no edges remain. Nodes with only self-loops are excluded.
    """
    levels = []
    remaining_edges = workspace.materialize(edges.filter("a <> b"))
    for iteration in count():
        parents = workspace.materialize(_choose_parents(remaining_edges, iteration))
        levels.append(parents)
        contracted = _replace_with_parent(
            _replace_with_parent(remaining_edges, "a", parents), "b", parents
        ).filter("a <> b")
        canonical_edges = contracted.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        remaining_edges = workspace.materialize(canonical_edges.distinct())
        if remaining_edges.isEmpty():
            break

    roots = levels.pop()
    for parents in reversed(levels):
        roots = _replace_with_parent(parents, "parent", roots)
    component_ids = roots.groupBy("parent").agg(F.min("node").alias("component"))
    return lookup_join(roots, component_ids, ["parent"]).select("node", "component")
