"""Shared utilities for the text jobs: tokenisation, rolling hashes and corpus-wide counts of hashed keys.

A corpus has about as many windows as words, so shuffling one row per window would move several times
the size of the corpus. The jobs count in three steps instead:

1. Each *shard* of documents pre-aggregates its keys and emits one row of arrays per hash *bucket*.
2. Each bucket sums the partial counts and returns the totals for every row in the same key order.
3. Each shard reads its totals alongside its documents.

Document ids and positions are never shuffled, and even a hot key is sent only once per shard.
"""

import math
import string
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    translate,
    when,
    xxhash64,
)

# Bytes of text a Python worker processes at once. The working arrays use about 15 times as much memory.
SHARD_BYTES = 8 * 2**20
# Shuffle block count is quadratic in the task count. Above this many shards, a task processes several sequentially.
MAX_TASKS = 16_384

PARTIAL_COUNTS_SCHEMA = (
    "shard int, bucket int, keys array<{key_type}>, counts array<int>"
)
TOTAL_COUNTS_SCHEMA = "shard int, bucket int, counts array<int>"

_ROW_OVERHEAD_BYTES = 64
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shard_documents(
    documents: DataFrame, shard_bytes: int
) -> tuple[DataFrame, int, int]:
    """Hash-partition documents on ``doc_id`` and ``text`` into balanced shards, adding a ``shard`` column.

    Also returns the shard and task counts. A row's shard is deterministic, so a retried task sees the
    same rows, and hashing the id spreads duplicate texts across shards.
    """
    row_bytes = (
        coalesce(octet_length("text"), lit(0)).cast("long") + _ROW_OVERHEAD_BYTES
    )
    total_bytes = documents.agg(F.sum(row_bytes)).first()[0] or 0
    n_shards = max(
        math.ceil(total_bytes / shard_bytes),
        documents.sparkSession.sparkContext.defaultParallelism,
    )
    shard = pmod(xxhash64("doc_id", "text"), lit(n_shards)).cast("int")
    n_tasks = min(n_shards, MAX_TASKS)
    return (
        documents.withColumn("shard", shard).repartitionById(n_tasks, "shard"),
        n_shards,
        n_tasks,
    )


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def slice_text_batches(
    batches: Iterator[pa.RecordBatch], slice_bytes: int = SHARD_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches at row boundaries into slices with about ``slice_bytes`` in their ``text`` column."""
    for batch in batches:
        slice_ids = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().cumsum()
            // slice_bytes
        )
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(slice_ids)]
        ):
            yield batch.slice(start, stop - start)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    # lower() is much faster than translate(), but would also change non-ASCII letters.
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by ``starts`` and ``lengths``."""
    return np.arange(lengths.sum()) + (starts - (lengths.cumsum() - lengths)).repeat(
        lengths
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning the flattened words and the word count of each text."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), pc.list_value_length(word_lists).fill_null(
        0
    ).to_numpy().astype(np.int64)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word, computed once per distinct word."""
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        encoded.indices.to_numpy()
    ]


def word_windows(
    n_words: np.ndarray, width: int, keep_short: bool = False
) -> tuple[np.ndarray, ...]:
    """Return the start and stop offsets of each text's sliding windows of ``width`` words, and its window count.

    With ``keep_short``, a text with at least one word but fewer than ``width`` yields a single window.
    """
    n_windows = np.maximum(n_words - width + 1, np.minimum(n_words, int(keep_short)))
    text_stops = n_words.cumsum()
    words_skipped = (text_stops - n_words) - (n_windows.cumsum() - n_windows)
    starts = np.arange(n_windows.sum()) + words_skipped.repeat(n_windows)
    return starts, np.minimum(starts + width, text_stops.repeat(n_windows)), n_windows


def rolling_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute each window's Rabin-Karp hash: a polynomial over its word hashes with an odd base, modulo 2**64.

    Each hash is the difference of two prefix sums, normalised for its start offset, so the cost is
    independent of window length. Each ``seed`` selects a different base.
    """
    base = xxhash.xxh3_64_intdigest(b"", seed) | 1
    powers = np.full(len(word_hashes), base, np.uint64).cumprod()
    inverse_powers = np.full(
        len(word_hashes), pow(base, -1, 2**64), np.uint64
    ).cumprod()
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), (word_hashes * powers).cumsum()]
    )
    hashes = (prefix_sums[stops] - prefix_sums[starts]) * inverse_powers[starts]
    # The polynomial's low bits barely depend on word order, so XOR the high bits into them.
    return (hashes ^ (hashes >> np.uint64(32))).view(np.int64)


def count_in_shard(shard: int, buckets: np.ndarray, keys: np.ndarray) -> pa.Table:
    """Step 1: return one row per bucket with the shard's distinct keys and their counts (``PARTIAL_COUNTS_SCHEMA``).

    Keys are only compared within a bucket, so bucketing by an independent hash effectively widens the key.
    """
    order, run_lengths = _group_equal_keys(buckets, keys)
    distinct_indices = order[run_lengths.cumsum() - 1]
    used_buckets, n_keys = np.unique(buckets[distinct_indices], return_counts=True)
    offsets = pa.array(np.append(0, n_keys.cumsum()), pa.int32())
    return pa.table(
        {
            "shard": np.full(len(used_buckets), shard, np.int32),
            "bucket": used_buckets.astype(np.int32),
            "keys": pa.ListArray.from_arrays(offsets, keys[distinct_indices]),
            "counts": pa.ListArray.from_arrays(offsets, run_lengths.astype(np.int32)),
        }
    )


def add_up_bucket(partial: pa.Table) -> pa.Table:
    """Step 2: replace a bucket's partial counts with per-key totals (``TOTAL_COUNTS_SCHEMA``), capped at 2**31 - 1."""
    counts = partial["counts"].combine_chunks()
    _, key_indices = np.unique(
        pc.list_flatten(partial["keys"]).to_numpy(), return_inverse=True
    )
    totals = (
        np.bincount(key_indices, counts.flatten().to_numpy())
        .clip(max=2**31 - 1)
        .astype(np.int32)
    )
    total_counts = pa.ListArray.from_arrays(counts.offsets, totals[key_indices])
    return partial.select(["shard", "bucket"]).append_column("counts", total_counts)


def lookup_corpus_counts(
    totals: pa.Table, buckets: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Step 3: return the corpus-wide count of each key a shard counted, given that shard's totals from step 2."""
    order, run_lengths = _group_equal_keys(buckets, keys)
    counts = np.empty(len(keys), np.int32)
    counts[order] = (
        pc.list_flatten(totals.sort_by("bucket")["counts"])
        .to_numpy()
        .repeat(run_lengths)
    )
    return counts


def _group_equal_keys(
    buckets: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    # Downcast because NumPy uses radix sort for narrow integer types, which is ten times as fast.
    buckets = buckets.astype(np.min_scalar_type(buckets.max(initial=0)))
    order = np.lexsort((keys, buckets))
    is_run_start = np.ones(len(order), bool)
    is_run_start[1:] = (np.diff(keys[order]) != 0) | (np.diff(buckets[order]) != 0)
    return order, np.diff(np.flatnonzero(is_run_start), append=len(order))
