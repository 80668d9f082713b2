import random
from collections import Counter

import pytest

from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    edited,
    generate_text,
    read_sample_texts,
    create_df_with_conflicting_columns,
)
from venuelake.llm import decontamination

ITEM_SCHEMA = "item_id long, text string"


def test_flags_exactly_the_sample_documents_containing_benchmark_items(spark, data_dir):
    items = [text.casefold() for _, text in read_sample_texts(data_dir, "benchmark")]
    texts = {
        doc_id: (text or "").casefold() for doc_id, text in read_sample_texts(data_dir)
    }
    match_counts = {
        doc_id: sum(item in text for item in items) for doc_id, text in texts.items()
    }
    rows = decontamination.benchmark_contamination(spark, data_dir).collect()
    assert {row.doc_id: row.n_items for row in rows} == match_counts
    assert (
        {row.doc_id for row in rows if row.contaminated}
        == {doc_id for doc_id in match_counts if match_counts[doc_id]}
        != set()
    )


def test_detects_obfuscated_items_without_false_positives(spark):
    long_item = generate_text(1, 60)
    unicode_item = f"Straße {generate_text(2, 20)}"
    short_item = "name three rivers"
    items = [
        (1, long_item),
        (1, long_item),
        (2, unicode_item),
        (None, short_item),
        (3, "yes"),
        (4, None),
        (5, ""),
    ]
    items += [(6, "Spell onomatopoeia"), (7, "世界上最长的河流是哪一条？")]
    rows = [
        (1, f"{generate_text(3, 7)} {long_item} {generate_text(4, 30)} {long_item}"),
        (1, f"{generate_text(3, 7)} {long_item} {generate_text(4, 30)} {long_item}"),
        (2, f"{generate_text(5, 9)} -- " + unicode_item.upper().replace(" ", "!!\n")),
        (3, f"{generate_text(6, 40)} {edited(long_item, 1, 2)} {generate_text(7, 40)}"),
        (4, " ".join(long_item.split()[3:])),
        (5, f"{generate_text(8, 150_000)} {unicode_item}"),
        (6, " ".join([long_item] * 80)),
        (None, f"Please {short_item}."),
        (10, " ".join(long_item.split()[:20])),
        (11, " ".join(long_item.split()[20:40])),
        (12, " ".join(sorted(long_item.split()))),
        (13, "yes"),
        (16, f"{generate_text(9, 5)} spell: Onomatopoeia. {generate_text(10, 5)}"),
        (17, "spell it out, onomatopoeia"),
        (18, "今天的问题：世界上最长的河流是哪一条？请回答。"),
        (19, "世界上最长的桥在哪里？"),
        (14, None),
        (15, ""),
    ]
    documents_df = create_df_with_conflicting_columns(spark, rows).coalesce(1)
    matches = decontamination.find_contamination(
        documents_df, create_df_with_conflicting_columns(spark, items, ITEM_SCHEMA)
    ).collect()
    assert len(matches) == 10
    assert {
        row.doc_id: (row.item_id, row.first_word, row.n_words) for row in matches
    } == {
        1: (1, 7, 60),
        2: (2, 9, 21),
        3: (1, 40, 60),
        4: (1, 0, 57),
        5: (2, 150_000, 21),
        6: (1, 0, 60),
        None: (None, 1, 3),
        13: (3, 0, 1),
        16: (6, 5, 2),
        18: (7, 5, 12),
    }
    similarity = {row.doc_id: row.similarity for row in matches}
    assert (similarity[1], similarity[2], similarity[3], similarity[4]) == (
        1,
        1,
        52 / 64,
        55 / 58,
    )


@pytest.fixture(scope="module")
def edited_quotes(spark):
    """Return a search function and the expected matches from a brute-force sliding-window comparison.

    The synthetic benchmark items share common phrases, and the documents contain edited quotes of those items.
    """

    def count_shingles(words):
        return Counter(zip(words, words[1:], words[2:]))

    items = [
        f"{generate_text(i % 2, 6)} {generate_text(10 + i, 12 + 3 * i)} {generate_text(2 + i % 5, 5)}"
        for i in range(20)
    ]
    items.append(f"{generate_text(8, 12)} " * 3 + generate_text(9, 6))
    item_freqs = Counter(
        shingle for item in items for shingle in count_shingles(item.split())
    )

    def sum_weights(shingle_counts):
        return sum(
            n * (len(items) // max(item_freqs[shingle], 1)).bit_length()
            for shingle, n in shingle_counts.items()
        )

    quotes = [
        edited(items[seed % len(items)], seed, 1 + seed % 5) for seed in range(400)
    ]
    texts = [
        f"{generate_text(100 + i, i % 30)} {quote} {generate_text(900 + i, i % 7)}"
        for i, quote in enumerate(quotes)
    ]
    texts += [quote.split(maxsplit=2)[2] for quote in quotes[:50]] + [
        f"{quote} {quote}" for quote in quotes[:50]
    ]
    expected = {}
    for item_id, item_words in enumerate(map(str.split, items)):
        item_shingles = count_shingles(item_words)
        for doc_id, doc_words in enumerate(map(str.split, texts)):
            if sum_weights(
                count_shingles(doc_words) & item_shingles
            ) >= 0.5 * sum_weights(item_shingles):
                windows = [
                    count_shingles(doc_words[start : start + len(item_words)])
                    for start in range(max(len(doc_words) - len(item_words), 0) + 1)
                ]
                scores = [
                    sum_weights(window & item_shingles)
                    / sum_weights(window | item_shingles)
                    for window in windows
                ]
                if max(scores) >= 0.6:
                    expected[doc_id, item_id] = (max(scores), scores.index(max(scores)))
    assert 100 < len(expected) < len(texts)

    def search(**options):
        input_dfs = spark.createDataFrame(
            enumerate(texts), DOCUMENT_SCHEMA
        ), spark.createDataFrame(enumerate(items), ITEM_SCHEMA)
        matches = decontamination.find_contamination(*input_dfs, **options).collect()
        return {
            (row.doc_id, row.item_id): (row.similarity, row.first_word)
            for row in matches
        }

    return search, expected


def test_full_radius_matches_brute_force(edited_quotes):
    search, expected = edited_quotes
    assert search(radius=64) == expected


def test_default_radius_has_high_recall_regardless_of_bitmap_size(edited_quotes):
    search, expected = edited_quotes
    matches = search()
    assert all(
        0.6 <= similarity <= expected[pair][0]
        for pair, (similarity, _) in matches.items()
    )
    assert len(matches) >= 0.98 * len(expected)
    assert search(max_bitmap_bytes=64) == matches


def test_all_matches_come_from_hamming_join(edited_quotes, monkeypatch):
    original_join = decontamination.hamming_join
    monkeypatch.setattr(
        decontamination, "hamming_join", lambda *args: original_join(*args).limit(0)
    )
    assert edited_quotes[0]() == {}


@pytest.mark.parametrize("radius", [3, 19])
def test_hamming_join_returns_each_pair_within_radius_once(spark, radius):
    rng = random.Random(1)

    def to_signed_int64(bits):
        return bits - (bits >> 63 << 64)

    items = [(i, i % 2, rng.getrandbits(64)) for i in range(20)]
    windows = [
        (
            i,
            i // 20 % 2,
            items[i % 20][2]
            ^ sum(1 << bit for bit in rng.sample(range(64), n_flipped_bits)),
        )
        for i, n_flipped_bits in enumerate(rng.choices(range(24), k=2000))
    ]
    expected = [
        (window_id, item_id, (window_fingerprint ^ item_fingerprint).bit_count())
        for window_id, window_size, window_fingerprint in windows
        for item_id, item_size, item_fingerprint in items
        if window_size == item_size
        and (window_fingerprint ^ item_fingerprint).bit_count() <= radius
    ]
    window_rows, item_rows = (
        [(key, size, to_signed_int64(bits)) for key, size, bits in rows]
        for rows in (windows, items)
    )
    # The n_items argument determines whether a broadcast join or a shuffle join is used.
    for n_items in (20, 10**6):
        joined_df = decontamination.hamming_join(
            spark.createDataFrame(
                window_rows, "window int, n_words int, fingerprint long"
            ),
            spark.createDataFrame(
                item_rows, "item int, n_words int, item_fingerprint long"
            ),
            radius=radius,
            n_items=n_items,
        )
        assert (
            sorted(map(tuple, joined_df.select("window", "item", "distance").collect()))
            == expected
        )


def test_empty_input_returns_no_rows(spark):
    for texts, items in (
        ([], [(1, generate_text(1, 9))]),
        ([(1, generate_text(1, 9))], []),
    ):
        documents_df = spark.createDataFrame(texts, DOCUMENT_SCHEMA)
        benchmark_df = spark.createDataFrame(items, ITEM_SCHEMA)
        assert (
            decontamination.find_contamination(documents_df, benchmark_df).collect()
            == []
        )
