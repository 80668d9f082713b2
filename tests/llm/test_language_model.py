import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    ascii_lower,
    read_sample_texts,
    create_df_with_conflicting_columns,
    split_words,
)
from venuelake.llm import language_model
from venuelake.llm.language_model import (
    END_TOKEN,
    END_CLASS,
    RARE_CLASS,
    ClusteringConfig,
)

# Synthetic grammar: each sentence takes one word from each part, in order.
SENTENCE_PARTS = (
    ["the", "a", "some"],
    ["cat", "dog", "Owl", "fox", "élan"],
    ["eats", "sees", "hears", "likes"],
)


def tokenize_text(text):
    return [*split_words(ascii_lower(text)), END_TOKEN]


def generate_sentences(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(part) for _ in range(count) for part in SENTENCE_PARTS)


def test_sample_counts_are_exact_and_class_model_outperforms_unigrams_on_held_out_text(
    spark, data_dir
):
    tokens_by_id = {
        doc_id: tokenize_text(text) for doc_id, text in read_sample_texts(data_dir)
    }
    held_out_ids = {
        doc_id for doc_id in tokens_by_id if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    token_counts = Counter(
        token
        for doc_id in tokens_by_id.keys() - held_out_ids
        for token in tokens_by_id[doc_id]
    )
    total_tokens = token_counts.total()

    rows = language_model.class_model_scores(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(tokens_by_id)
    for row in rows:
        tokens = tokens_by_id[row.doc_id]
        assert row[1:5] == (
            row.doc_id in held_out_ids,
            len(tokens),
            sum(token in token_counts for token in tokens),
            total_tokens,
        )
        base_score = sum(
            math.log10(
                (token_counts[token] + 1) / (total_tokens + len(token_counts) + 1)
            )
            for token in tokens
        )
        assert row.base_score == pytest.approx(base_score, rel=1e-10)
    held_out_rows = [row for row in rows if row.held_out]
    assert (
        sum(row.score - row.base_score for row in held_out_rows)
        / sum(row.n_tokens for row in held_out_rows)
        > 0.1
    )


def test_scores_match_class_bigram_probabilities_including_edge_cases(spark, settings):
    training_rows = [(i, generate_sentences(i, 3)) for i in range(200)]
    training_rows += [
        (200, None),
        (201, ""),
        (202, " \n"),
        (203, "once"),
        training_rows[0],
        (204, generate_sentences(0, 50_000)),
    ]
    held_out_rows = [
        (-1, "the cat eats"),
        (-2, "eats cat the"),
        (-3, "the unseen eats"),
        (None, "a dog"),
    ]
    config = ClusteringConfig(n_classes=5, n_frequent=10)

    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        vocabulary = language_model.cluster_words(
            spark.createDataFrame(training_rows, DOCUMENT_SCHEMA), config
        ).collect()
    classes = {row.word: row.word_class for row in vocabulary}
    token_counts = Counter(
        token for _, text in training_rows for token in tokenize_text(text)
    )
    assert {row.word: row["count"] for row in vocabulary} == token_counts
    assert sorted(
        tuple({classes[ascii_lower(word)] for word in part}) for part in SENTENCE_PARTS
    ) == [(2,), (3,), (4,)]
    assert (classes[END_TOKEN], classes["once"]) == (END_CLASS, RARE_CLASS)

    class_mass = Counter({RARE_CLASS: 0.5})
    transition_counts = np.zeros((5, 5))
    for word, count in token_counts.items():
        class_mass[classes[word]] += count + 0.5
    for _, text in training_rows:
        for prev_word, word in pairwise([END_TOKEN, *tokenize_text(text)]):
            transition_counts[classes[prev_word], classes[word]] += 1

    def compute_probability(prev_word, word):
        prev_class = classes.get(prev_word, RARE_CLASS)
        word_class = classes.get(word, RARE_CLASS)
        transition_prob = (
            transition_counts[prev_class, word_class]
            + 5 * class_mass[word_class] / class_mass.total()
        ) / (transition_counts[prev_class].sum() + 5)
        return transition_prob * (token_counts[word] + 0.5) / class_mass[word_class]

    assert sum(
        compute_probability("the", word) for word in [*token_counts, "unseen"]
    ) == pytest.approx(1)
    documents_df = create_df_with_conflicting_columns(
        spark, training_rows + held_out_rows
    )
    rows = language_model.score_documents(
        documents_df, col("doc_id") < 0, config
    ).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == len(training_rows + held_out_rows)
    for doc_id, text in training_rows + held_out_rows:
        bigram_counts = Counter(pairwise([END_TOKEN, *tokenize_text(text)]))
        assert scores[doc_id] == pytest.approx(
            sum(
                n * math.log10(compute_probability(*bigram))
                for bigram, n in bigram_counts.items()
            )
        )
    assert scores[-1] > scores[-2] + 5


def test_clustering_distinguishes_words_by_infrequent_context_words(spark):
    # In these synthetic sentences, only the infrequent words "kitten" and "truck" distinguish "purrs" from "honks".
    texts = ["the cat eats", "a car stops"] * 100
    texts += ["the kitten eats", "a truck stops", "the cat naps", "a car skids"] * 20
    texts += ["the kitten purrs", "a truck honks"] * 3
    documents_df = spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA)
    vocabulary = language_model.cluster_words(
        documents_df, ClusteringConfig(n_classes=8, n_frequent=6)
    ).collect()
    classes = {row.word: row.word_class for row in vocabulary}
    assert classes["purrs"] == classes["eats"] != classes["stops"] == classes["honks"]


def test_exchange_clustering_converges_to_local_optimum():
    tokens = np.random.default_rng(1).zipf(1.3, 3000) % 20
    bigram_counts = np.zeros((20, 20))
    np.add.at(bigram_counts, (np.roll(tokens, 1), tokens), 1)

    def compute_log_likelihood(classes):
        transition_counts = Counter(zip(classes[np.roll(tokens, 1)], classes[tokens]))
        class_counts = Counter(classes[tokens])
        return sum(
            count * math.log(count / class_counts[left] / class_counts[right])
            for (left, right), count in transition_counts.items()
        )

    classes, _ = language_model.run_exchange_clustering(
        bigram_counts, n_classes=6, max_sweeps=50
    )
    candidate_assignments = [
        np.where(np.arange(20) == token, target_class, classes)
        for token in range(2, 20)
        for target_class in range(2, 6)
    ]
    assert max(map(compute_log_likelihood, candidate_assignments)) == pytest.approx(
        compute_log_likelihood(classes)
    )


def test_distributed_class_reassignment_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    texts = [" ".join(f"w{rank % 70}" for rank in rng.zipf(1.3, 30)) for _ in range(40)]
    documents_df = spark.createDataFrame(
        list(enumerate([*texts, "once"])), DOCUMENT_SCHEMA
    )
    corpus = language_model.TokenisedCorpus(documents_df, lit(False), shard_bytes=500)
    bigram_counts = Counter(
        bigram
        for text in [*texts, "once"]
        for bigram in pairwise([END_TOKEN, *tokenize_text(text)])
    )

    def compute_log_likelihood(classes):
        transition_counts = Counter()
        class_counts = Counter()
        for (prev_word, word), count in bigram_counts.items():
            transition_counts[classes[prev_word], classes[word]] += count
            class_counts[classes[word]] += count
        return sum(
            count * math.log(count / class_counts[left] / class_counts[right])
            for (left, right), count in transition_counts.items()
        )

    assignments, history = (
        language_model.seed_classes(
            corpus, ClusteringConfig(n_classes=6, n_frequent=8)
        )[0],
        [],
    )
    for _ in range(3):
        contexts, class_pairs = language_model.count_contexts(corpus, assignments, 6)
        assignments = language_model.reassign_word_classes(
            corpus, contexts, class_pairs, lambda counts: counts >= 2
        )
        history.append(
            {
                row.word: row.word_class
                for row in corpus.classified_words(assignments).collect()
            }
        )
    for before, after in pairwise(history):
        assert before != after and (after[END_TOKEN], after["once"]) == (
            END_CLASS,
            RARE_CLASS,
        )
        for word in before.keys() - {END_TOKEN, "once"}:
            max_log_likelihood = max(
                compute_log_likelihood(before | {word: target_class})
                for target_class in (before[word], 2, 3, 4, 5)
            )
            assert compute_log_likelihood(
                before | {word: after[word]}
            ) == pytest.approx(max_log_likelihood, rel=1e-12)


@pytest.mark.parametrize("rows", [[], [(1, "never trained")]])
def test_empty_training_set_assigns_probability_one_to_every_text(spark, rows):
    scored_rows = language_model.score_documents(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), lit(True)
    ).collect()
    assert list(map(tuple, scored_rows)) == [
        pytest.approx((1, True, 3, 0, 0, 0.0, 0.0, 1.0))
    ] * len(rows)
