from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    ascii_lower,
    edited,
    generate_text,
    read_sample_texts,
    create_df_with_conflicting_columns,
    split_words,
)
from venuelake.llm.near_duplicates import (
    CountVectorTree,
    jaccard_join,
    near_duplicate_groups,
    find_similar_pairs,
)


def get_shingles(text):
    words = split_words(ascii_lower(text))
    return {
        " ".join(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_groups(rows):
    doc_shingles = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    component_ids = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        [doc for doc in doc_shingles if doc[0] is not None and doc[1]], 2
    ):
        overlap = len(left_shingles & right_shingles)
        if (
            100 * overlap >= 80 * (len(left_shingles) + len(right_shingles) - overlap)
            and component_ids[left_id] != component_ids[right_id]
        ):
            min_root, max_root = sorted(
                (component_ids[left_id], component_ids[right_id])
            )
            component_ids = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in component_ids.items()
            }
    return Counter(
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in doc_shingles
    )


def test_sample_documents_match_brute_force(spark, data_dir):
    rows = jaccard_join(spark, data_dir).collect()
    assert Counter(map(tuple, rows)) == brute_force_groups(read_sample_texts(data_dir))
    assert sum(row.doc_id != row.component_id for row in rows) > 10


@pytest.mark.parametrize("tile_shingles", [250_000, 3_000])
def test_edge_cases_transitive_chains_and_large_clusters_match_brute_force(
    spark, tile_shingles
):
    base_text = generate_text(1, 104)
    chain_words = generate_text(2, 700).split()
    long_text = generate_text(3, 60_000)
    boilerplate = generate_text(4, 40)
    rows = [
        (1, base_text),
        (2, " ".join(base_text.split()[:84])),
        (3, generate_text(5, 104)),
        (4, " ".join(generate_text(5, 104).split()[:83])),
        (5, "One two"),
        (6, " ONE\ttwo\n"),
        (7, "É two"),
        (8, "é two"),
        (9, None),
        (10, ""),
        (11, " "),
        (None, base_text),
        (12, generate_text(6, 30)),
        (12, generate_text(6, 30)),
        (-13, long_text),
        (14, edited(long_text, 1, 500)),
        *[
            (100 - step, " ".join(chain_words[10 * step : 10 * step + 104]))
            for step in range(60)
        ],
        *[(200 + i, edited(generate_text(7, 150), i, i % 6)) for i in range(300)],
        *[
            (600 + i, f"{boilerplate} {generate_text(600 + i, i % 12)}")
            for i in range(100)
        ],
    ]
    actual = near_duplicate_groups(
        create_df_with_conflicting_columns(spark, rows), tile_shingles=tile_shingles
    ).collect()
    assert Counter(map(tuple, actual)) == brute_force_groups(rows)
    component_ids = {row.doc_id: row.component_id for row in actual}
    assert (
        component_ids[2],
        component_ids[4],
        component_ids[6],
        component_ids[8],
        component_ids[100],
    ) == (1, 4, 5, 8, 41)


@pytest.mark.parametrize("tile_shingles", [250_000, 3_000])
def test_similar_pairs_and_class_membership_match_brute_force(spark, tile_shingles):
    base_text = generate_text(1, 104)
    boilerplate = generate_text(2, 60)
    long_text = generate_text(3, 60_000)
    rows = [
        (1, base_text),
        (1, base_text),
        (2, base_text),
        (3, " ".join(base_text.split()[:84])),
        (None, base_text),
        (4, None),
        (5, ""),
    ]
    rows += [
        (6, "One two"),
        (7, "one\ttwo"),
        (8, long_text),
        (-9, edited(long_text, 1, 500)),
    ]
    rows += [(100 + i, edited(generate_text(4, 150), i, i % 6)) for i in range(120)]
    rows += [
        (300 + i, f"{boilerplate} {generate_text(300 + i, i % 12)}") for i in range(60)
    ]
    pairs_df, membership_df = find_similar_pairs(
        create_df_with_conflicting_columns(spark, rows), tile_shingles=tile_shingles
    )
    members = membership_df.collect()
    class_ids = {row.doc_id: row.class_id for row in members}

    doc_ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [get_shingles(text) for _, text in rows]
    expected, n_links = set(), Counter()
    for left, right in combinations(
        [i for i in range(len(rows)) if doc_ids[i] is not None and shingle_sets[i]], 2
    ):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        union_size = len(shingle_sets[left] | shingle_sets[right])
        if 100 * overlap >= 80 * union_size:
            n_links.update([left, right])
            expected.add(
                (
                    *sorted([class_ids[doc_ids[left]], class_ids[doc_ids[right]]]),
                    overlap / union_size,
                )
            )
    assert sorted(map(tuple, pairs_df.collect())) == sorted(
        pair for pair in expected if pair[0] != pair[1]
    )
    assert Counter(
        (row.doc_id, row.n_shingles, row.n_links) for row in members
    ) == Counter(
        (doc_ids[i], len(shingle_sets[i]), n_links[i]) for i in range(len(rows))
    )
    assert (
        class_ids[2],
        class_ids[3],
        class_ids[7],
        class_ids[313],
        class_ids[None],
    ) == (1, 3, 6, 301, None)


def test_empty_input_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], DOCUMENT_SCHEMA)
    assert [
        result_df.collect()
        for result_df in (
            near_duplicate_groups(empty_df),
            *find_similar_pairs(empty_df),
        )
    ] == [[], [], []]


def test_tree_search_returns_exactly_the_points_satisfying_jaccard_bound():
    rng = np.random.default_rng(1)
    points = (
        rng.poisson(2, (30, 24)).repeat(20, axis=0) + rng.poisson(0.2, (600, 24))
    ).astype(np.uint8)
    sizes = points.sum(axis=1, dtype=np.int64)
    tree = CountVectorTree(points, sizes)
    assert len(tree.levels) == 3
    for point, size in zip(points, sizes):
        overlaps = np.minimum(points, point).sum(axis=1)
        expected_indices = np.flatnonzero(
            100 * overlaps >= 80 * (size + sizes - overlaps)
        )
        assert sorted(tree.search(point, size, 80)) == list(expected_indices)
        assert len(expected_indices) < 60
