import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit, sequence

from tests.helpers import evaluate
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    generate_text,
    create_df_with_conflicting_columns,
)
from venuelake.llm import spelling


def brute_force_variants(counts: Counter, min_length: int = 6) -> list[tuple]:
    """Compute the expected rows by trying every single-character deletion and substitution."""
    vocab = {
        word: n for word, n in counts.items() if len(word) >= min_length and n >= 5
    }
    alphabet = {"", *"".join(vocab)}
    neighbours = {word: set() for word in vocab}
    for word in vocab:
        for candidate in {
            word[:i] + letter + word[i + 1 :]
            for i in range(len(word))
            for letter in alphabet
        }:
            if candidate in vocab and candidate != word:
                neighbours[word].add(candidate)
                neighbours[candidate].add(word)
    top_neighbour = {
        word: min(variants, key=lambda w: (-vocab[w], w))
        for word, variants in neighbours.items()
        if variants
    }
    forms = {
        word: form
        for word, form in top_neighbour.items()
        if vocab[form] >= 5 * vocab[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return sorted(
        (w, forms.get(w), find_root(w), n, len(neighbours[w]), vocab.get(forms.get(w)))
        for w, n in vocab.items()
    )


def create_occurrences_df(spark, counts: Counter):
    counts_df = spark.createDataFrame(list(counts.items()), "word string, n int")
    return counts_df.withColumn("vector", explode(sequence(lit(1), "n")))


@pytest.mark.parametrize("tile_letters", [400_000, 1_500])
def test_dense_vocabulary_grouping_matches_brute_force(spark, tile_letters):
    rng = random.Random(1)
    # Synthetic words. "a" and "á" map to the same vector dimension, and the anagrams have identical vectors.
    words = ["".join(rng.choices("aábc_🍕", k=rng.randint(3, 6))) for _ in range(4000)]
    words += ["".join(letters) for letters in permutations("abcdef")] + [
        "abcde",
        "abcdeg",
        "a" * 9,
        "a" * 10,
    ]
    counts = Counter({word: rng.choice([4, 5, 5, 25, 25, 125]) for word in words})
    actual = spelling.group_variants(
        create_occurrences_df(spark, counts), min_length=4, tile_letters=tile_letters
    ).collect()
    assert sorted(map(tuple, actual)) == brute_force_variants(counts, min_length=4)
    assert any(row.form and row.form != row.root for row in actual)


def test_grouping_handles_long_chains_ties_and_edge_case_text(spark):
    chain = {"a" * (6 - step) + "b" * step: 5 ** (step + 1) for step in range(6)}
    counts = Counter(
        chain
        | {
            "colour": 5,
            "colours": 25,
            "colóur": 25,
            "short": 9,
            "x" * 3000: 25,
            "x" * 2999: 5,
        }
    )
    rows = [(None, f"{word.capitalize()}, " * n) for word, n in counts.items()] + [
        (1, None),
        (2, ""),
    ]
    rows += [(3, "ÉCLAIR 4éclair")] * 5
    counts.update({"Éclair": 5, "éclair": 5})
    actual = spelling.group_variants(
        spelling.extract_words(create_df_with_conflicting_columns(spark, rows))
    ).collect()
    assert sorted(map(tuple, actual)) == brute_force_variants(counts)
    roots = {row.word: row.root for row in actual}
    assert (roots["aaaaaa"], roots["colour"], roots["Éclair"]) == (
        "abbbbb",
        "colours",
        "Éclair",
    )


def test_count_tree_finds_all_neighbours_with_few_false_positives(spark):
    words = [word for word in generate_text(1, 9000).split() if len(word) == 6]
    vectors = np.array(evaluate(spark, spelling.letter_counts, words))
    batches = spelling.CountTree(vectors).search(vectors[:200], may_gain=True, step=100)
    candidates = [pair for probes, points in batches for pair in zip(probes, points)]
    char_counts = list(map(Counter, words))
    expected = {
        (i, j)
        for i in range(200)
        for j, counts in enumerate(char_counts)
        if (char_counts[i] - counts).total() <= 1
    }
    assert expected <= set(candidates) and len(set(candidates)) == len(
        candidates
    ) < 0.03 * 200 * len(words)


def test_empty_input_returns_no_rows(spark):
    assert (
        spelling.group_variants(
            spelling.extract_words(spark.createDataFrame([], DOCUMENT_SCHEMA))
        ).collect()
        == []
    )
