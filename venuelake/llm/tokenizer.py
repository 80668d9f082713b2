"""Byte-level BPE encoding and decoding, with long texts split into overlapping chunks.

The split pattern pre-tokenizes a text into *pieces*, and BPE merges are applied to each piece independently.
A chunk that starts at an arbitrary character may be split incorrectly at first, but the pattern has no
lookbehind: once two scans share a boundary, they agree from there on. Chunks are therefore pre-tokenized in
parallel and stitched at the first boundary shared by adjacent chunks, which gives exactly the same pieces
as scanning the whole text.
"""

import base64
import hashlib
import os
import sys
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    get,
    lag,
    lead,
    length,
    lit,
    make_valid_utf8,
    md5,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    substring,
    transform,
    when,
    xxhash64,
)

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A scan can be wrong only in its first three and last two characters, the length of a contraction.
_MIN_OVERLAP = 8
_CACHED_PIECES = 2**17
_ROWS_PER_BATCH = 256

_ENCODED_SCHEMA = "doc_id long, token_ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, ids_sha256 string, decoded binary"


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the token-to-id mapping from a ``.tiktoken`` file. Only the driver needs access to the file."""
    lines = Path(path).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }


def encode(
    documents: DataFrame,
    ranks: dict[bytes, int],
    chunk_chars: int = 32_768,
    overlap: int = 64,
    decoded: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for every row, matching tiktoken's encoding without special tokens.

    Texts that fit in one chunk need no stitching and are encoded without a shuffle. Neither ``chunk_chars``
    nor ``overlap`` affects the ids. Setting ``decoded`` is equivalent to calling :func:`decode` on the result,
    but uses one Python worker per task instead of two.

    Null or empty texts have no tokens, and invalid UTF-8 is replaced with U+FFFD. Duplicate rows are each
    encoded, and ``doc_id`` may be null. Extra columns are ignored.
    """
    if not _MIN_OVERLAP <= overlap <= chunk_chars:
        raise ValueError(f"overlap must be between {_MIN_OVERLAP} and chunk_chars")
    broadcast_ranks = documents.sparkSession.sparkContext.broadcast(ranks)
    splitter = regex.compile(SPLIT_PATTERN)
    unknown_chars = _characters_unknown_to_tiktoken()

    def find_piece_bounds(text: str) -> list[int]:
        if not text.isascii() and not unknown_chars.isdisjoint(text):
            text = "".join(
                "#" if character in unknown_chars else character for character in text
            )
        return list(
            accumulate(map(len, splitter.findall(text, concurrent=False)), initial=0)
        )

    def pretokenize_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            starts = [
                np.array(find_piece_bounds(chunk.as_py())[:-1], np.int32)
                + offset.as_py()
                for chunk, offset in zip(batch["chunk"], batch["offset"])
            ]
            yield batch.drop_columns("chunk").append_column(
                "starts", pa.array(starts, pa.list_(pa.int32()))
            )

    def encode_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tiktoken.Encoding(
            "piece",
            pat_str=r"(?s).+",
            mergeable_ranks=broadcast_ranks.value,
            special_tokens={},
        )

        @lru_cache(_CACHED_PIECES)
        def encode_and_pack(piece: str) -> bytes:
            return array("i", encoder.encode_ordinary(piece)).tobytes()

        for batch in _split_batches(batches):
            encoded = []
            for text, starts in zip(batch["text"].to_pylist(), batch["starts"]):
                bounds = (
                    [*starts.values.to_numpy().tolist(), len(text)]
                    if starts.is_valid
                    else find_piece_bounds(text)
                )
                packed_ids = b"".join(
                    [
                        encode_and_pack(text[start:stop])
                        for start, stop in pairwise(bounds)
                    ]
                )
                encoded.append(np.frombuffer(packed_ids, np.int32))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "token_ids": pa.array(encoded, pa.list_(pa.int32())),
                }
            )

    def encode_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _decode_token_batches(encode_pieces(batches), broadcast_ranks.value)

    texts = documents.select(
        col("doc_id").cast("long"),
        make_valid_utf8(coalesce("text", lit(""))).alias("text"),
    )
    is_long = length("text") > chunk_chars
    long_texts = texts.filter(is_long).withColumn(
        "text_key", md5(concat_ws(" ", xxhash64("doc_id"), "text"))
    )

    # A single possessive regex extracts all chunks in linear time, unlike repeated substring() calls.
    base_chunks = regexp_extract_all("text", lit(f"(?s).{{1,{chunk_chars}}}+"), 0)
    overlapping_chunks = transform(
        "cores",
        lambda chunk, index: concat_ws(
            "", chunk, substring(get("cores", index + 1), 1, overlap)
        ),
    )
    chunks = (
        long_texts.select("text_key", base_chunks.alias("cores"))
        .select("text_key", posexplode(overlapping_chunks).alias("number", "chunk"))
        .select("text_key", (col("number") * chunk_chars).alias("offset"), "chunk")
        .repartition("text_key", "offset")
        .distinct()
        .mapInArrow(
            pretokenize_chunks, "text_key string, offset int, starts array<int>"
        )
    )

    # If adjacent chunks share no boundary, their overlap is inside one long piece and can be stitched at any point.
    chunk_window = Window.partitionBy("text_key").orderBy("offset")
    shared_boundary = array_min(
        array_intersect(lag("starts").over(chunk_window), F.slice("starts", 1, overlap))
    )
    stitch_offset = when(col("offset") == 0, 0).otherwise(
        coalesce(shared_boundary, col("offset") + overlap // 2)
    )
    starts_in_range = F.filter(
        "starts", lambda start: (start >= col("seam")) & (start < col("next_seam"))
    )
    piece_starts = (
        chunks.withColumn("seam", stitch_offset)
        .withColumn("next_seam", lead("seam", default=2**31 - 1).over(chunk_window))
        .groupBy("text_key")
        .agg(flatten(sort_array(collect_list(starts_in_range))).alias("starts"))
    )
    df = long_texts.join(piece_starts, "text_key").drop("text_key")
    df = df.unionByName(texts.filter(~is_long), allowMissingColumns=True)
    return (
        df.mapInArrow(encode_and_decode, _DECODED_SCHEMA)
        if decoded
        else df.mapInArrow(encode_pieces, _ENCODED_SCHEMA)
    )


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, their checksum ``ids_sha256``, and the concatenated token bytes as ``decoded``.

    The result is binary because a token may end inside a character. The checksum covers the ids as
    little-endian 32-bit integers. Both ``decoded`` and the checksum are null if the list is null or contains
    a null or unknown id. Extra columns are ignored.
    """
    broadcast_ranks = encoded.sparkSession.sparkContext.broadcast(ranks)
    df = encoded.select(col("doc_id").cast("long"), col("token_ids").cast("array<int>"))
    return df.mapInArrow(
        lambda batches: _decode_token_batches(batches, broadcast_ranks.value),
        _DECODED_SCHEMA,
    )


def _decode_token_batches(
    batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int]
) -> Iterator[pa.RecordBatch]:
    vocab_ids = np.array(sorted(ranks.values()))
    vocab_tokens = pa.array(sorted(ranks, key=ranks.get), pa.binary())
    # Out-of-range ids are clipped to a sentinel entry that maps to no token.
    id_to_index = np.full(vocab_ids[-1] + 2, -1)
    id_to_index[vocab_ids] = np.arange(len(vocab_ids))
    for batch in _split_batches(batches):
        token_ids = batch["token_ids"]
        offsets = np.append(
            0, pc.list_value_length(token_ids).fill_null(0).to_numpy().cumsum()
        )
        indices = id_to_index[
            token_ids.flatten().fill_null(-1).to_numpy().clip(-1, len(id_to_index) - 1)
        ]
        tokens = vocab_tokens.take(pa.array(indices, mask=indices < 0))
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=token_ids.is_null()), b""
        )
        checksums = [
            (
                hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                if text.is_valid
                else None
            )
            for ids, text in zip(token_ids, texts)
        ]
        yield batch.append_column(
            "ids_sha256", pa.array(checksums, pa.string())
        ).append_column("decoded", texts)


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
            yield batch.slice(start, _ROWS_PER_BATCH)


def _characters_unknown_to_tiktoken() -> frozenset[str]:
    """Return the letters and digits that tiktoken treats as symbols because they postdate its Unicode version."""
    pattern = r"[\p{L}\p{N}]+"
    alphanumerics = "".join(
        regex.findall(pattern, "".join(map(chr, range(sys.maxunicode + 1))))
    )
    byte_ranks = {bytes([value]): value for value in range(256)}
    encoder = tiktoken.Encoding(
        "probe", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    return frozenset(alphanumerics) - frozenset(
        encoder.decode(encoder.encode_ordinary(alphanumerics))
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes.

    The vocabulary is read from ``byte_bpe_50k.tiktoken`` in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    ranks = read_ranks(
        os.path.join(
            tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"
        )
    )
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return encode(documents, ranks, decoded=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        sha2("decoded", 256).alias("decoded_sha256"),
    )
