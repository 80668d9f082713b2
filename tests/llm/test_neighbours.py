import math
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from tests.llm.corpora import create_df_with_conflicting_columns
from venuelake.llm import neighbours
from venuelake.llm.neighbours import build_index, nearest_neighbours, search_index
from venuelake.sources.workspace import materialize

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(results, ids: np.ndarray, vectors: np.ndarray) -> float:
    """Validate the query IDs, ranks and scores, then return recall@20 against the exact nearest neighbours."""
    results_by_query = defaultdict(list)
    for row in sorted(results, key=lambda row: row.rank):
        results_by_query[row.query_id].append(row)
    assert set(results_by_query) == set(ids[ids % 20 == 0])
    hits = 0
    for query_id, rows in results_by_query.items():
        scores = dict(zip(ids, (vectors * vectors[ids == query_id]).sum(axis=1)))
        del scores[query_id]
        assert [row.rank for row in rows] == list(range(1, 21))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            [scores[row.vec_id] for row in rows], rel=1e-12
        )
        hits += len(
            {row.vec_id for row in rows}
            & set(sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:20])
        )
    return hits / (20 * len(results_by_query))


def test_recall_on_sample_embeddings(spark, data_root):
    table = pq.read_table(f"{data_root}/sf0.1/embeddings.parquet")
    results = nearest_neighbours(spark, f"{data_root}/sf0.1").collect()
    assert (
        compute_recall(
            results,
            table["vec_id"].to_numpy(),
            np.array(table["embedding"].to_pylist()),
        )
        >= 0.9
    )


@pytest.mark.parametrize("max_tasks", [100, 2])
def test_recall_with_varying_norms_duplicates_and_dense_cluster(
    spark, monkeypatch, max_tasks
):
    monkeypatch.setattr("venuelake.llm.neighbours.MAX_TASKS", max_tasks)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(4500, 32)) * rng.lognormal(0, 0.5, (4500, 1))
    vectors[::3] = vectors[0]
    vectors[1::9] = 2 * vectors[1] + rng.normal(0, 0.02, (500, 32))
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    index_df = materialize(build_index(vectors_df, shard_rows=1500))
    assert sorted(
        vec_id for row in index_df.select("vec_ids").collect() for vec_id in row.vec_ids
    ) == list(range(4500))
    results = search_index(
        index_df, vectors_df.filter(col("vec_id") % 20 == 0), block_rows=100
    ).collect()
    assert compute_recall(results, np.arange(4500), vectors) >= 0.9


def test_each_shard_tunes_beam_width_to_target_recall(spark):
    vectors = np.random.default_rng(2).normal(size=(6000, 48))
    vectors_df = materialize(
        spark.createDataFrame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    )
    beam_widths = []
    for target_recall in (0.7, 0.99):
        index_df = materialize(
            build_index(vectors_df, shard_rows=3000, recall=target_recall)
        )
        avg_beam_width, avg_recall, min_recall = index_df.agg(
            avg("beam_width"), avg("recall"), F.min("recall")
        ).first()
        results = search_index(
            index_df, vectors_df.filter(col("vec_id") % 20 == 0)
        ).collect()
        assert (
            min_recall >= target_recall
            and compute_recall(results, np.arange(6000), vectors) >= avg_recall - 0.01
        )
        beam_widths.append(avg_beam_width)
    assert beam_widths[0] < beam_widths[1] < 500


def test_shards_are_sized_by_bytes(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_BYTES", 2**17)
    shard_counts = []
    for dimensions in (4, 448):
        vectors = np.random.default_rng(3).normal(size=(128, dimensions))
        index_df = build_index(
            spark.createDataFrame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
        )
        shard_counts.append(index_df.select("shard").distinct().count())
    assert shard_counts == [1, 4]


def test_norms_beyond_float32_range_do_not_reduce_recall(spark):
    vectors = np.random.default_rng(4).normal(size=(600, 8))
    vectors[7] *= 1e80
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    results = search_index(
        materialize(build_index(vectors_df)), vectors_df.filter(col("vec_id") % 20 == 0)
    ).collect()
    assert compute_recall(results, np.arange(600), vectors) >= 0.9


def test_robust_prune_matches_naive_implementation():
    rng = np.random.default_rng(5)
    degree = 12
    alpha = 1.2
    points = neighbours._l2_normalize(rng.normal(size=(200, 4)))
    nodes = np.arange(40)
    candidates = np.array([rng.permutation(200)[:50] for _ in nodes])
    distances = np.linalg.norm(points[:, None].astype(float) - points, axis=2)
    for node, actual in zip(
        nodes, neighbours._robust_prune(points, nodes, candidates, degree, alpha)
    ):
        expected = []
        for factor in (1, alpha):
            for candidate in sorted(
                set(candidates[node]) - {node, *expected},
                key=lambda candidate: distances[node, candidate],
            ):
                if all(
                    factor * distances[neighbour, candidate]
                    > distances[node, candidate]
                    for neighbour in expected
                ):
                    expected.append(candidate)
        assert list(actual) == (expected + [node] * degree)[:degree]


def test_full_width_beam_ranks_all_nodes_across_repeated_searches():
    points = neighbours._l2_normalize(np.random.default_rng(6).normal(size=(300, 16)))
    edges, entry_points = neighbours._build_graph(
        points, degree=4, beam_width=8, alpha=1.2
    )
    graph = neighbours._SearchGraph(points, edges)
    for queries in (points[:9], points[9:12]):
        beams, scores, _ = graph.search(entry_points, queries, 302)
        assert (np.sort(beams[:, :300]) == np.arange(300)).all() and (
            beams[:, 300:] == graph.no_node
        ).all()
        expected = np.take_along_axis(queries @ points.T, beams[:, :300], axis=1)
        assert (
            scores[:, :300] == pytest.approx(expected, abs=1e-6)
            and (np.diff(scores[:, :300]) <= 0).all()
        )


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, -1.0]),
        (4, [-1.0, 0.0]),
        (5, [1.0, 1.0, 1.0]),
    ]
    rows += [
        (6, None),
        (7, []),
        (8, [0.0, 0.0]),
        (9, [1.0, None]),
        (10, [math.nan, 1.0]),
        (11, [-math.inf, 1.0]),
    ]
    rows += [(12, [-0.0, -0.0]), (13, [math.inf, 1.0]), (14, [None, None])]
    vectors_df = create_df_with_conflicting_columns(
        spark, [*rows, (None, [9.0, 9.0])], VECTOR_SCHEMA
    )
    results = sorted(
        map(
            tuple,
            search_index(materialize(build_index(vectors_df)), vectors_df).collect(),
        )
    )
    assert results[:3] == [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)]
    assert [row[0] for row in results] == [1] * 3 + [2] * 3 + [3] * 3 + [4] * 3


def test_empty_input_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], VECTOR_SCHEMA)
    assert search_index(build_index(empty_df), empty_df).collect() == []
