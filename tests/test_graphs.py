"""Tests for the graph algorithms on high-diameter graphs such as chains and cycles."""

from __future__ import annotations

from itertools import pairwise
from random import Random

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from skyledger.operators import graphs
from skyledger.sources.values import literal_rows
from tests.comparing import collect_sorted_rows


@pytest.fixture
def passes(monkeypatch):
    """Record each intermediate DataFrame that an algorithm writes."""
    written_dfs, get_writer = [], DataFrame.write.fget
    monkeypatch.setattr(
        DataFrame,
        "write",
        property(lambda df: written_dfs.append(df) or get_writer(df)),
    )
    return written_dfs


def group_by_root(roots_df):
    components = {}
    for node, root in collect_sorted_rows(roots_df.select("node", "root")):
        components.setdefault(root, {root}).add(node)
    return components


@pytest.mark.parametrize("few_rows", [graphs.FEW_ROWS, 0], ids=["plain", "salted"])
def test_connected_components_converges_quickly_on_long_shuffled_chain(
    spark, passes, monkeypatch, few_rows
):
    monkeypatch.setattr(graphs, "FEW_ROWS", few_rows)
    chain = Random(0).sample(range(1, 501), 500)
    edges = [*pairwise(chain), (700, 600), (600, 700), (800, 800)]
    roots_df = graphs.connected_components(
        literal_rows(spark, edges, "src bigint, dst bigint")
    )
    assert group_by_root(roots_df) == {1: set(chain), 600: {600, 700}}
    assert len(passes) < 40


def test_strong_components_separates_chained_directed_cycles(spark, passes):
    cycles = [list(range(0, 120)), [200, 201, 202], [300, 301]]
    edges = [edge for cycle in cycles for edge in pairwise([*cycle, cycle[0]])]
    edges += [(5, 200), (202, 300), (301, 400), (500, 7)]
    roots_df = graphs.strong_components(
        literal_rows(spark, edges, "src bigint, dst bigint")
    )
    assert sorted(map(sorted, group_by_root(roots_df).values())) == cycles
    assert len(passes) < 60


def test_strong_components_pass_count_is_logarithmic_in_cycle_length(spark, passes):
    cycle = Random(0).sample(range(2**11), 2**11)
    edges_df = literal_rows(
        spark, list(pairwise([*cycle, cycle[0]])), "src bigint, dst bigint"
    )
    assert list(group_by_root(graphs.strong_components(edges_df)).values()) == [
        set(cycle)
    ]
    assert len(passes) < 25


def test_strong_components_matches_mutual_reachability_on_random_graph(spark):
    rng, nodes = Random(3), range(60)
    edges = [(a, (a + rng.randint(-3, 4)) % 70) for a in nodes for _ in range(2)]
    reachable = {node: {node} for edge in edges for node in edge}
    for _ in nodes:
        for a, b in edges:
            reachable[a] |= reachable[b]
    components = {
        frozenset(b for b in reachable[a] if a in reachable[b]) for a in reachable
    }
    roots_df = graphs.strong_components(
        literal_rows(spark, edges, "src bigint, dst bigint")
    )
    assert set(map(frozenset, group_by_root(roots_df).values())) == {
        c for c in components if len(c) > 1
    }
    assert roots_df.where("node = root").isEmpty()


@pytest.mark.parametrize("length", [3, 2**55])
def test_shortest_paths_breaks_ties_by_fewest_hops(spark, passes, length):
    edges = [(a, b, length) for a, b in pairwise(range(31))] + [(0, 2, 2 * length)]
    paths_df = graphs.shortest_paths(
        literal_rows(spark, edges, "src int, dst int, length bigint")
    )
    assert collect_sorted_rows(paths_df) == [
        (a, b, (b - a) * length, b - a - (a == 0 and b > 1))
        for a in range(31)
        for b in range(a + 1, 31)
    ]
    assert len(passes) < 12
