import hashlib
import os
import random
import struct
from collections import Counter

import pytest
import tiktoken
from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    generate_text,
    read_sample_texts,
    create_df_with_conflicting_columns,
)
from venuelake.llm.tokenizer import (
    SPLIT_PATTERN,
    bpe_round_trip,
    decode,
    encode,
    read_ranks,
)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    )


@pytest.fixture(scope="module")
def whole_text_ids(ranks):
    return tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_sample_documents_match_tiktoken_and_round_trip(
    spark, data_dir, whole_text_ids
):
    expected = []
    for doc_id, text in read_sample_texts(data_dir):
        ids = whole_text_ids(text or "")
        digests = (
            hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)),
            hashlib.sha256((text or "").encode()),
        )
        expected.append((doc_id, len(ids), *(digest.hexdigest() for digest in digests)))
    assert sorted(map(tuple, bpe_round_trip(spark, data_dir).collect())) == sorted(
        expected
    )


@pytest.mark.parametrize(
    ("chunk_chars", "overlap", "n_words"),
    [(8, 8, 100), (29, 9, 100), (32_768, 64, 300_000)],
)
def test_chunked_encoding_matches_whole_text_encoding(
    spark, ranks, whole_text_ids, chunk_chars, overlap, n_words
):
    # Synthetic text with chunk boundaries inside contractions, whitespace, long pre-tokens and multi-byte characters.
    fragments = [
        "'s",
        "'re",
        "'ll",
        "'",
        "l",
        " ",
        "  ",
        "\n",
        "\r\n",
        "!",
        "42",
        "word",
        "é",
        "字",
        "🙂",
        "\x00",
    ]
    fragments += [
        "\u088f",
        "\x1c",
        "\xa0",
        "<|endoftext|>",
        "a" * 40,
        " " * 21,
        "-" * 19,
    ]
    rng = random.Random(chunk_chars)
    rows = [(i, "".join(rng.choices(fragments, k=i))) for i in range(300)]
    rows += [
        (300, None),
        (None, "no id " * 9),
        rows[200],
        (200, "same id " * 9),
        (301, generate_text(1, n_words)),
    ]
    rows += [(302, "a🙂" * (n_words // 5)), (303, "x" * n_words)]

    encoded_df = encode(
        create_df_with_conflicting_columns(spark, rows), ranks, chunk_chars, overlap
    )
    actual = decode(encoded_df, ranks).toArrow().to_pylist()
    assert Counter(
        (row["doc_id"], tuple(row["token_ids"]), row["decoded"]) for row in actual
    ) == Counter(
        (doc_id, tuple(whole_text_ids(text or "")), (text or "").encode())
        for doc_id, text in rows
    )


def test_decode_returns_raw_bytes_or_null(spark, ranks):
    token_id_lists = [[ranks[b"\xc3"]], [], None, [1, None], [1, 10**6]]
    encoded_df = spark.createDataFrame(
        list(enumerate(token_id_lists)), "doc_id long, token_ids array<int>"
    )
    assert [row.decoded for row in sorted(decode(encoded_df, ranks).collect())] == [
        b"\xc3",
        b"",
        None,
        None,
        None,
    ]


def test_invalid_utf8_is_replaced_and_empty_input_returns_no_rows(spark, ranks):
    invalid_df = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a\xffb").cast("string").alias("text")
    )
    assert (
        decode(encode(invalid_df, ranks), ranks).first().decoded.decode()
        == "a\N{REPLACEMENT CHARACTER}b"
    )
    assert encode(spark.createDataFrame([], DOCUMENT_SCHEMA), ranks).collect() == []
