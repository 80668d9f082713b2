import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    generate_text,
    create_df_with_conflicting_columns,
)
from venuelake.llm import quality
from venuelake.llm.quality import (
    fit_additive_model,
    quality_score,
    quality_scores,
    train_classifier,
)

LABEL_SCHEMA = "doc_id long, quality int"


def test_predicts_held_out_labels_without_leakage(spark, data_dir, tmp_path):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }
    rows = sorted(quality_scores(spark, data_dir).collect())
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    held_out_predictions = {
        row.doc_id: row.predicted
        for row in rows
        if row.held_out and labels.get(row.doc_id) is not None
    }
    assert (
        np.mean(
            [
                predicted == labels[doc_id]
                for doc_id, predicted in held_out_predictions.items()
            ]
        )
        >= 0.95
    )

    flipped_labels = [
        1 - label if doc_id in held_out_predictions else label
        for doc_id, label in labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(labels), "quality": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    text_only_table = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(text_only_table, tmp_path / "documents.parquet")
    assert sorted(quality_scores(spark, str(tmp_path)).collect()) == rows


def test_pairwise_terms_learn_feature_interactions():
    features = np.random.default_rng(1).random((4000, 4))
    labels = ((features[:, 1] > 0.5) != (features[:, 3] > 0.5)).astype(int)

    def compute_held_out_accuracy(n_pairs):
        model = fit_additive_model(
            features[:3000],
            labels[:3000],
            cycles=30,
            n_pairs=n_pairs,
            learning_rate=0.1,
        )
        return np.mean((model.probabilities(features[3000:]) > 0.5) == labels[3000:])

    assert compute_held_out_accuracy(0) < 0.6
    assert compute_held_out_accuracy(1) > 0.95


def test_training_and_scoring_handle_edge_cases(spark):
    # Synthetic low-quality documents consist of a single repeated word.
    rows = [(i, generate_text(i, 30) if i % 2 else f"BUY{i} " * 30) for i in range(100)]
    edge_case_rows = [
        rows[1],
        (None, generate_text(1, 30)),
        (100, None),
        (101, ""),
        (102, generate_text(2, 30) + " BUY1" * 300_000),
    ]
    labels = [(i, i % 2) for i in range(100)] + [
        (1, 1),
        (3, 0),
        (4, None),
        (None, 1),
        (999, 1),
    ]
    documents_df = create_df_with_conflicting_columns(spark, rows + edge_case_rows)
    model = train_classifier(
        documents_df,
        create_df_with_conflicting_columns(spark, labels, LABEL_SCHEMA),
        max_rows=80,
    )
    scores = dict(
        documents_df.select("doc_id", quality_score(model, col("text"))).collect()
    )
    assert all((scores[i] >= 0.3) == i % 2 for i in range(100))
    assert (
        scores[None] == scores[1]
        and 0 <= scores[100] == scores[101] <= 1
        and scores[102] < 0.3
    )


def test_score_is_one_half_without_training_labels(spark):
    empty_df = spark.createDataFrame([], DOCUMENT_SCHEMA)
    model = train_classifier(empty_df, spark.createDataFrame([], LABEL_SCHEMA))
    assert (
        spark.range(1).select(quality_score(model, lit("any text"))).first()[0] == 0.5
    )
    assert empty_df.select(quality_score(model, col("text"))).collect() == []


def test_text_features_match_hand_computed_values():
    (features,) = quality.extract_text_features(
        pa.array(["Go, go é!\n\n$5 go\n$5 go".encode()])
    )
    byte_class_counts = {
        "lower_case": 7,
        "upper_case": 1,
        "digit": 2,
        "full_stop": 0,
        "comma": 1,
        "exclamation": 1,
    }
    byte_class_counts |= {"symbol": 2, "white_space": 7, "non_ascii": 2}
    expected = {
        f"{name}_bytes": count / 23 for name, count in byte_class_counts.items()
    }
    expected |= {
        "words": 7,
        "word_length": 23 / 7,
        "line_length": 7 / 3,
        "distinct_words": 4 / 7,
    }
    expected |= {"commonest_word": 2 / 7, "distinct_word_pairs": 6 / 7}
    expected |= {"distinct_lines": 2 / 3, "finished_lines": 1 / 3}
    assert dict(zip(quality.FEATURES, features)) == pytest.approx(expected)


@pytest.mark.parametrize("shape", [(9,), (5, 6)])
def test_shallow_tree_selects_first_split_with_max_gain(shape):
    rng = np.random.default_rng(1)
    # Empty bins produce ties between adjacent split points.
    hessians = rng.integers(1, 9, shape) * (np.indices(shape)[0] % 2 == 0)
    gradients = rng.integers(-9, 9, shape) * (hessians > 0)
    candidate_trees = []
    for splits in product(*map(range, shape)):
        leaf_ids = sum(
            2**axis * (np.indices(shape)[axis] > split)
            for axis, split in enumerate(splits)
        )
        leaf_values = np.array(
            [
                gradients[leaf_ids == leaf].sum()
                / (hessians[leaf_ids == leaf].sum() + 5)
                for leaf in range(4)
            ]
        )
        candidate_trees.append(
            (leaf_values[leaf_ids], (leaf_values[leaf_ids] * gradients).sum())
        )
    (updates, gain), (best_updates, best_gain) = quality._fit_shallow_tree(
        gradients, hessians
    ), max(candidate_trees, key=lambda tree: tree[1])
    assert gain == pytest.approx(best_gain) and updates == pytest.approx(best_updates)


def test_log_odds_equal_intercept_plus_term_contributions():
    features = np.random.default_rng(1).random((300, 3))
    model = fit_additive_model(
        features,
        (features.prod(axis=1) > 0.1).astype(int),
        5,
        n_pairs=2,
        learning_rate=0.1,
    )
    for row, score in zip(features, model.probabilities(features)):
        bins = [sum(edges < value) for edges, value in zip(model.edges, row)]
        table_indices = {
            term: tuple(
                bins[feature_idx] // 8 ** (len(term) - 1) for feature_idx in term
            )
            for term in model.tables
        }
        contributions = [
            model.tables[term][index] for term, index in table_indices.items()
        ]
        assert np.log(score / (1 - score)) == pytest.approx(
            model.intercept + sum(contributions)
        )


def test_score_threshold_is_inclusive(spark, small_data_dir, monkeypatch):
    monkeypatch.setattr(quality, "quality_score", lambda model, text: lit(0.3))
    assert {
        row.predicted for row in quality_scores(spark, small_data_dir).collect()
    } == {1}
