"""Tests for the graph algorithms, using small partitions so each task sees only a small fraction of the edges."""

import random

import pytest

from tests.brute_force.tables import connected_components
from tests.helpers import assert_same_rows, collect_rows, table
from venuelake.operators import graph


@pytest.fixture(autouse=True)
def passes(settings, monkeypatch) -> list:
    """Force small partitions and yield a list that records one entry per `materialize` call."""
    calls, materialize = [], graph.materialize
    monkeypatch.setattr(
        graph, "materialize", lambda df: calls.append(None) or materialize(df)
    )
    aqe_conf = {
        "coalescePartitions.enabled": "false",
        "advisoryPartitionSizeInBytes": "4k",
    }
    with settings(
        {f"spark.sql.adaptive.{key}": value for key, value in aqe_conf.items()}
    ):
        yield calls


def test_connected_components_converge_in_few_passes_on_chains_hubs_and_cycles(
    spark, passes
):
    rng = random.Random(6)
    nodes = rng.sample(range(-(2**62), 2**62, 2**40), 6000)
    chain = nodes[:2000]
    spokes = nodes[2000:4000]
    other_nodes = nodes[4000:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(spokes), spoke) for spoke in spokes),
        *((n, n + 1) for n in range(1, 1000)),
    ]
    edges += [(rng.choice(other_nodes), rng.choice(other_nodes)) for _ in range(1200)]
    actual_df = graph.find_component_roots(
        table(
            spark,
            "a bigint, b bigint",
            [{"a": a, "b": b} for a, b in edges + edges[:50]],
        )
    )
    expected = connected_components({node for edge in edges for node in edge}, edges)
    assert_same_rows(
        actual_df,
        [{"id": node, "root": root} for node, root in expected.items() if node != root],
    )
    assert 1 < len(passes) < 16


def test_hop_counts_follow_shortest_paths_across_neighbourhoods(spark, passes):
    chain = [(node, node + 1, node // 1000) for node in range(3000)]
    edges = [
        *chain,
        (3000, 0, 7),
        (2, 2500, 8),
        (2500, 1500, 9),
        (5, 5, 1),
        (9000, 1, 1),
    ]
    columns = ("source", "target", "neighbourhood")
    edges_df = table(
        spark,
        "source int, target int, neighbourhood int",
        [dict(zip(columns, edge)) for edge in edges],
    )
    actual_df = graph.compute_hop_counts(
        table(spark, "node int", [{"node": 0}, {"node": 0}, {"node": -1}]), edges_df
    )
    expected = {
        n: n if n < 1500 else n - 1496 if n < 2500 else n - 2497 for n in range(3001)
    } | {-1: 0}
    assert {row["node"]: row["depth"] for row in collect_rows(actual_df)} == expected
    assert len(passes) < 10
