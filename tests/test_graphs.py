"""Tests for connected components."""

from itertools import pairwise
from random import Random

from cardsieve.operators.graphs import connected_components
from cardsieve.sources.workspace import Workspace
from tests.builders import make_df, values


def components(spark, edges):
    edges_df = make_df(
        spark, "a bigint, b bigint", ({"a": a, "b": b} for a, b in edges)
    )
    return values(connected_components(edges_df, Workspace(spark, "test")))


def test_handles_long_chain_star_reversed_edges_and_self_loops(spark):
    chain = Random(7).sample(range(300), 300)
    leaves = range(1_000, 1_500)
    edges = [
        *pairwise(chain),
        *((1_250, leaf) for leaf in leaves),
        (-1, -2),
        (-2, -1),
        (-9, -9),
    ]
    expected = dict.fromkeys(chain, 0) | dict.fromkeys(leaves, 1_000) | {-1: -2, -2: -2}
    assert components(spark, edges) == sorted(expected.items())


def test_empty_graph_has_no_components(spark):
    assert components(spark, []) == []
