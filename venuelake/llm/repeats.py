"""Corpus-wide deduplication of boilerplate lines and long repeated passages."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    get,
    length,
    lit,
    lower,
    md5,
    octet_length,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from venuelake.functions.columns import let
from venuelake.llm.corpus import (
    PARTIAL_COUNTS_SCHEMA,
    SHARD_BYTES,
    TOTAL_COUNTS_SCHEMA,
    add_up_bucket,
    lookup_corpus_counts,
    count_in_shard,
    hash_words,
    rolling_hashes,
    shard_documents,
    split_words,
    word_windows,
)
from venuelake.sources.workspace import materialize

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def drop_common_lines(
    documents: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Remove boilerplate lines shared by many documents, such as menus, footers and notices.

    Lines are normalized by trimming ASCII whitespace and lowercasing A-Z. A line is removed everywhere if
    its normalized form has at least ``min_length`` characters and appears in at least ``min_documents``
    documents. Returns every input row, with the remaining lines in ``text``, plus ``n_lines`` (before
    removal) and ``n_dropped``.

    Null or empty text counts as one empty line and is returned empty, as is text whose lines are all removed.
    Documents are identified by ``doc_id`` and text, so duplicate rows count once and a null id is treated like
    any other. Extra columns pass through, but existing ``n_lines`` and ``n_dropped`` columns are overwritten.
    Run time is linear in a document's line count, and several copies of its text must fit in task memory.
    """
    lines = split(coalesce("text", lit("")), "\n")
    key = col("key")
    # lower() is much faster than translate(), but would also change non-ASCII letters.
    is_ascii = octet_length(key) == length(key)
    lower_key = when(is_ascii, lower(key)).otherwise(
        translate(key, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )
    hashed_lines = materialize(
        documents.select(
            "doc_id", xxhash64("text").alias("text_hash"), lines.alias("lines")
        )
        .select("doc_id", "text_hash", posexplode("lines").alias("position", "line"))
        .withColumn("key", btrim("line", lit(_WHITE_SPACE)))
        .filter(length(key) >= min_length)
        .select(
            "doc_id", "text_hash", "position", unhex(md5(lower_key)).alias("line_hash")
        )
    )

    # Materialize both sides of the next join so that AQE can split partitions skewed by a very common line.
    common_lines = materialize(
        hashed_lines.select("line_hash", "doc_id", "text_hash")
        .distinct()
        .groupBy("line_hash")
        .count()
        .filter(col("count") >= min_documents)
    )
    positions_to_drop = (
        hashed_lines.join(common_lines, "line_hash", "left_semi")
        .groupBy(col("doc_id").alias("drop_id"), col("text_hash").alias("drop_hash"))
        .agg(collect_set("position").alias("dropped"))
    )

    keyed_documents = documents.select(
        struct("*").alias("row"), "doc_id", xxhash64("text").alias("text_hash")
    )
    join_condition = col("doc_id").eqNullSafe(col("drop_id")) & (
        col("text_hash") == col("drop_hash")
    )
    annotated_documents = keyed_documents.join(
        positions_to_drop, join_condition, "left"
    ).select(
        "row",
        split(coalesce("row.text", lit("")), "\n").alias("lines"),
        coalesce("dropped", array().cast("array<int>")).alias("dropped"),
    )
    kept_positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    # Without let(), the split would be re-evaluated per line when a caller's filter is pushed down through this step.
    kept_lines = let(
        "lines",
        lambda line_array: transform(kept_positions, lambda pos: get(line_array, pos)),
    )
    cleaned_row = (
        col("row")
        .withField("text", array_join(kept_lines, "\n"))
        .withField("n_lines", size("lines").cast("long"))
        .withField("n_dropped", size("dropped").cast("long"))
    )
    return annotated_documents.select(cleaned_row.alias("row")).select("row.*")


def remove_repeated_passages(
    documents: DataFrame, window: int = 35, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once in the corpus.

    All occurrences are removed, including those within a single document. Returns one row per input row:
    ``doc_id``, ``n_words``, ``n_removed``, ``spans`` (the maximal removed intervals of 0-based word positions,
    with ``stop`` exclusive) and ``text`` (the remaining words, joined by spaces).

    Each window is identified by two Rabin-Karp hashes. One selects its bucket, and a second, 64-bit hash
    distinguishes it from the roughly one million windows in that bucket, so the false positive rate does not
    grow with corpus size.

    Null or blank text has no words, and nothing is removed from text shorter than a window. Duplicate rows
    count as repeated passages. ``doc_id`` is only passed through and may be null. Extra columns are ignored.
    A very long text is never split across shards, and needs about fifteen times its size in memory.
    """
    shards, n_shards, n_tasks = shard_documents(
        documents.select("doc_id", "text"), shard_bytes
    )

    def hash_windows(words: pa.Array, n_words: np.ndarray) -> tuple[np.ndarray, ...]:
        word_hashes = hash_words(words)
        starts, stops, _ = word_windows(n_words, window)
        buckets = rolling_hashes(word_hashes, starts, stops, seed=1) % n_shards
        return starts, buckets, rolling_hashes(word_hashes, starts, stops)

    def count_windows(shard: pa.Table) -> pa.Table:
        _, buckets, keys = hash_windows(*split_words(shard["text"].combine_chunks()))
        return count_in_shard(shard["shard"][0].as_py(), buckets, keys)

    def remove_duplicate_spans(shard: pa.Table, total_counts: pa.Table) -> pa.Table:
        words, n_words = split_words(shard["text"].combine_chunks())
        starts, buckets, keys = hash_windows(words, n_words)
        duplicate_starts = starts[lookup_corpus_counts(total_counts, buckets, keys) > 1]

        # A window starts a new span unless it overlaps or is adjacent to the previous one in the same document.
        doc_offsets = np.append(0, n_words.cumsum())
        doc_indices = np.searchsorted(doc_offsets, duplicate_starts, side="right") - 1
        is_span_start = (np.diff(doc_indices, prepend=-1) > 0) | (
            np.diff(duplicate_starts, prepend=0) > window
        )
        span_starts = duplicate_starts[is_span_start]
        span_stops = duplicate_starts[np.roll(is_span_start, -1)] + window
        doc_starts = doc_offsets[doc_indices[is_span_start]]
        spans = pa.StructArray.from_arrays(
            [span_starts - doc_starts, span_stops - doc_starts], ["start", "stop"]
        )

        deltas = np.bincount(span_starts, minlength=len(words) + 1) - np.bincount(
            span_stops, minlength=len(words) + 1
        )
        keep_mask = deltas.cumsum()[:-1] == 0
        kept_offsets = np.append(0, keep_mask.cumsum())[doc_offsets]
        kept_words = pa.ListArray.from_arrays(kept_offsets, words.filter(keep_mask))
        return pa.table(
            {
                "doc_id": shard["doc_id"].cast(pa.int64()),
                "n_words": n_words,
                "n_removed": n_words - np.diff(kept_offsets),
                "spans": pa.ListArray.from_arrays(
                    np.searchsorted(span_starts, doc_offsets), spans
                ),
                "text": pc.binary_join(kept_words, " "),
            }
        )

    total_counts = (
        shards.groupBy("shard")
        .applyInArrow(count_windows, PARTIAL_COUNTS_SCHEMA.format(key_type="long"))
        .repartitionById(n_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(add_up_bucket, TOTAL_COUNTS_SCHEMA)
        .repartitionById(n_tasks, "shard")
    )
    schema = "doc_id long, n_words long, n_removed long, spans array<struct<start long, stop long>>, text string"
    return (
        shards.groupBy("shard")
        .cogroup(total_counts.groupBy("shard"))
        .applyInArrow(remove_duplicate_spans, schema)
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents. Return each document's line counts and remaining text's SHA-256."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    cleaned = drop_common_lines(documents, min_documents=10, min_length=1)
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word sequences. Return each document's word counts and remaining text's SHA-256."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    cleaned = remove_repeated_passages(documents, window=35)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


# DuckDB reference implementations of the two queries above. The tests compare them with the Spark results.
LINE_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), numbered AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM numbered
), judged AS (
    SELECT *, line_key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY line_key) >= 10 AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), numbered AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), passages AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS passage
    FROM numbered
), counted AS (
    SELECT doc_id, place, word, place + 34 <= n_words AND count(*) OVER (PARTITION BY passage) > 1 AS repeats
    FROM passages
), judged AS (
    SELECT *, bool_or(repeats) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 34 PRECEDING AND CURRENT ROW) AS removed
    FROM counted
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""
