"""Detect benchmark contamination in a corpus, tolerating changes to case, punctuation or a few words.

Each document window with the length of a benchmark item gets a SimHash fingerprint of its weighted
shingles. A multi-index join finds every item of that length whose fingerprint is within a Hamming
radius (Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", 2012), and
each candidate is verified by exact weighted Jaccard similarity. Shingles are weighted by inverse
item frequency to down-weight the benchmark's boilerplate phrases.

A window's similarity to any item is at most the fraction of its shingles that occur in the benchmark.
A bitmap prefilter uses this upper bound to prune windows that cannot match, so clean text is only scanned.
The scan needs only the bitmap; weights are joined to the candidate passages after filtering.
"""

import math
from collections.abc import Iterator
from itertools import accumulate, combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    arrow_udf,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    least,
    length,
    lit,
    make_valid_utf8,
    pmod,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from venuelake.llm.corpus import (
    hash_words,
    ranges,
    rolling_hashes,
    split_words,
    slice_text_batches,
    word_windows,
)
from venuelake.operators.relational import lookup_join
from venuelake.sources.workspace import materialize, materialize_with_metrics, release

_FINGERPRINT_BITS = 64
_MAX_ENTRIES_PER_ITEM = 2048
_MAX_BROADCAST_ENTRIES = 500_000
# Longer candidate spans are split into overlapping passages so that their fingerprints fit in memory.
_PASSAGE_SHINGLES = 2048
_SCAN_BYTES = 2 * 2**20
# Scripts written without spaces. Each character is tokenised as a word.
_UNSPACED_SCRIPT_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]\pM*)"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 3,
    min_percent: int = 60,
    radius: int | None = None,
    max_bitmap_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Return each document's best-matching window for every benchmark item (``item_id``, ``text``) it contains.

    A window matches if its fingerprint is within ``radius`` of the item's and its similarity is at least
    ``min_percent``. Verbatim quotes always match. The default radius comes from :func:`hamming_radius_for_recall`,
    and a radius of 64 verifies every window. A document shorter than an item is treated as one window, and an
    item shorter than a shingle as one shingle. ``max_bitmap_bytes`` caps the size of the broadcast bitmap and
    does not affect the result.

    Returns ``doc_id``, ``text_hash`` (``xxhash64`` of the text), ``item_id``, ``similarity``, the Hamming
    ``distance``, and the window's ``first_word`` (zero-based) and ``n_words``. Ties go to the earliest window.
    Matching ignores case and punctuation; tokens with no letter or digit are skipped.

    Texts with no words never match, and empty input returns no rows. A very long text needs about twenty times
    its size in task memory. Duplicate rows count once, ids may be null, and extra columns are ignored.
    """

    def shingle_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            word_hashes, n_words = _hash_normalised_words(batch["text"])
            starts, stops, counts = word_windows(
                n_words, shingle_words, keep_short=True
            )
            shingles = pa.ListArray.from_arrays(
                np.append(0, counts.cumsum()),
                rolling_hashes(word_hashes, starts, stops),
            )
            yield pa.record_batch(
                {"item_id": batch["item_id"], "n_words": n_words, "shingles": shingles}
            )

    items, metrics = materialize_with_metrics(
        benchmark.select(
            col("item_id").cast("long"), make_valid_utf8("text").alias("text")
        )
        .distinct()
        .mapInArrow(shingle_items, "item_id long, n_words long, shingles array<long>")
        .filter(col("n_words") > 0)
        .withColumn("item_key", xxhash64("shingles")),
        items=count("*"),
        shingles=zeroifnull(F.sum(size("shingles"))),
        lengths=collect_set("n_words"),
    )
    # Map each shingle width (in words) to the item sizes (in shingles) at that width.
    sizes_by_width: dict[int, list[int]] = {}
    for n_words in sorted(metrics["lengths"]):
        sizes_by_width.setdefault(min(n_words, shingle_words), []).append(
            max(n_words - shingle_words, 0) + 1
        )
    weights = materialize(
        items.select(explode(array_distinct("shingles")).alias("shingle"))
        .groupBy("shingle")
        .agg(
            length(F.bin((metrics["items"] / count("*")).cast("long"))).alias("weight")
        )
    )
    max_weight = metrics["items"].bit_length()

    bitmap = _broadcast_shingle_bitmap(
        weights, n_bytes=min(8 * metrics["shingles"], max_bitmap_bytes)
    )
    passages = materialize(
        _find_candidate_passages(documents, bitmap, sizes_by_width, min_percent)
    )
    bitmap.destroy()
    # Deduplicate passages so that one shared by many documents is searched only once.
    weighted_passages = materialize(
        _collect_weighted_shingles(
            passages, ["passage_key", "width", "is_whole"], weights, max_weight
        )
    )
    weighted_items = _collect_weighted_shingles(
        items, ["item_key", "n_words"], weights, max_weight
    )
    weighted_items = materialize(
        weighted_items.withColumn("item_fingerprint", _full_text_fingerprint())
    )

    candidates = hamming_join(
        _window_fingerprints(weighted_passages, sizes_by_width, min_percent),
        weighted_items.select("item_key", "n_words", "item_fingerprint"),
        hamming_radius_for_recall(min_percent) if radius is None else radius,
        metrics["items"],
    )
    matches = materialize(
        _select_best_candidates(candidates, weighted_passages, weighted_items)
    )

    first_word = (col("first_word") + col("best.start")).alias("first_word")
    sort_key = struct(
        "best.rank", first_word, "best.distance", col("length").alias("n_words")
    )
    contamination = materialize(
        matches.filter(-col("best.rank") >= min_percent / 100)
        .join(items.select("item_key", "item_id"), "item_key")
        .join(passages, "passage_key")
        .groupBy("doc_id", "text_hash", "item_id")
        .agg(F.min(sort_key).alias("best"))
        .withColumn("similarity", -col("best.rank"))
        .select(
            "doc_id",
            "text_hash",
            "item_id",
            "similarity",
            "best.distance",
            "best.first_word",
            "best.n_words",
        )
    )
    release(items, weights, passages, weighted_passages, weighted_items, matches)
    return contamination


def hamming_radius_for_recall(min_percent: int, recall: float = 0.9) -> int:
    """Return the Hamming radius that achieves ``recall`` for windows exactly at the similarity threshold.

    Each bit differs with probability theta / pi, where theta is the angle between the two shingle vectors
    (Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002). Windows with higher
    similarity are missed far less often.
    """
    p_flip = math.acos(2 * min_percent / (100 + min_percent)) / math.pi
    n_bits = _FINGERPRINT_BITS
    cdf = accumulate(
        math.comb(n_bits, n) * p_flip**n * (1 - p_flip) ** (n_bits - n)
        for n in range(n_bits)
    )
    return sum(probability < recall for probability in cdf)


def hamming_join(
    windows: DataFrame, items: DataFrame, radius: int, n_items: int
) -> DataFrame:
    """Join windows to items on ``n_words`` where ``fingerprint`` and ``item_fingerprint`` are within ``radius``.

    When split into m blocks, matching fingerprints differ by at most ``radius // m`` bits in at least one block.
    Each item is indexed under every value within that distance of each of its blocks, so an equi-join finds all
    pairs. To maximise selectivity, the join uses the fewest blocks that the per-item index limit allows. Each
    pair is returned once, for its first matching block, with its Hamming ``distance``. ``n_items`` is an upper
    bound on the row count of ``items``.
    """

    def entries_per_item(n_blocks: int) -> int:
        width = math.ceil(_FINGERPRINT_BITS / n_blocks)
        return n_blocks * sum(
            math.comb(width, n_flips) for n_flips in range(radius // n_blocks + 1)
        )

    n_blocks = next(
        n
        for n in range(2, _FINGERPRINT_BITS)
        if entries_per_item(n) <= _MAX_ENTRIES_PER_ITEM
    )
    spans = list(
        pairwise(_FINGERPRINT_BITS * i // n_blocks for i in range(n_blocks + 1))
    )
    block_radius = radius // n_blocks

    def split_blocks(bits: Column) -> list[Column]:
        return [
            shiftright(bits, start).bitwiseAND(2 ** (stop - start) - 1)
            for start, stop in spans
        ]

    def build_flip_masks(width: int) -> Column:
        flip_positions = (
            bits
            for n in range(block_radius + 1)
            for bits in combinations(range(width), n)
        )
        return lit(np.array([sum(1 << bit for bit in bits) for bits in flip_positions]))

    index = (
        items.select(
            "*",
            posexplode(array(split_blocks(col("item_fingerprint")))).alias(
                "block", "bits"
            ),
        )
        .withColumn(
            "flip",
            explode(
                get(
                    array([build_flip_masks(stop - start) for start, stop in spans]),
                    "block",
                )
            ),
        )
        .withColumn(
            "index_key",
            xxhash64("n_words", "block", col("bits").bitwiseXOR(col("flip"))),
        )
        .drop("n_words", "block", "bits", "flip")
    )
    if n_items * entries_per_item(n_blocks) <= _MAX_BROADCAST_ENTRIES:
        index = broadcast(index)

    diff_bits = col("fingerprint").bitwiseXOR(col("item_fingerprint"))
    matching_blocks = [
        when(bit_count(bits) <= block_radius, i)
        for i, bits in enumerate(split_blocks(diff_bits))
    ]
    return (
        windows.select(
            "*",
            posexplode(array(split_blocks(col("fingerprint")))).alias("block", "bits"),
        )
        .withColumn("index_key", xxhash64("n_words", "block", "bits"))
        # Prevent an automatic broadcast: the optimizer cannot estimate either side's row count after the explode.
        .hint("merge")
        .join(index, "index_key")
        .withColumn("distance", bit_count(diff_bits))
        .filter(
            (col("distance") <= radius) & (col("block") == coalesce(*matching_blocks))
        )
        .drop("index_key", "block", "bits")
    )


def simhash_windows(
    shingles: np.ndarray, weights: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute each window's SimHash as the weighted bitwise majority of its shingle hashes.

    Votes are scaled by the square root of the shingle weight, so that the cosine similarity of two windows
    is the fraction of weight they share.
    """
    signs = (
        np.unpackbits(shingles.view(np.uint8))
        .reshape(-1, _FINGERPRINT_BITS)
        .astype(np.int32)
        * 2
        - 1
    )
    cum_votes = np.zeros((len(shingles) + 1, _FINGERPRINT_BITS), np.int32)
    cum_votes[1:] = (signs * np.sqrt(256 * weights).astype(np.int32)[:, None]).cumsum(
        axis=0
    )
    return np.packbits(cum_votes[stops] > cum_votes[starts]).view(np.int64)


def window_similarities(
    passage: np.ndarray, weights: np.ndarray, item: np.ndarray, item_weight: int
) -> np.ndarray:
    """Return the weighted Jaccard similarity of the item's shingle multiset to each same-size window, by offset."""
    window_size = min(len(item), len(passage))
    positions = np.argsort(passage, kind="stable")
    sorted_passage = passage[positions]
    sorted_item = np.sort(item)
    item_counts = np.searchsorted(
        sorted_item, sorted_passage, "right"
    ) - np.searchsorted(sorted_item, sorted_passage)

    # If a shingle occurs n times in the item, only its first n occurrences in a window are in the intersection.
    # An occurrence therefore counts in the windows that contain it and start after the n-th previous occurrence.
    nth_prev = np.arange(len(passage)) - item_counts
    has_nth_prev = nth_prev >= np.searchsorted(sorted_passage, sorted_passage)
    first_start = (
        np.maximum(
            np.where(has_nth_prev, positions[nth_prev.clip(0)], -1),
            positions - window_size,
        )
        + 1
    )
    deltas = np.zeros(len(passage) + 1, np.int64)
    np.add.at(deltas, first_start, weights[positions])
    deltas[1:] -= weights
    intersection = deltas.cumsum()[:-window_size]

    cum_weights = np.append(0, weights.cumsum())
    return intersection / (
        cum_weights[window_size:]
        - cum_weights[:-window_size]
        + item_weight
        - intersection
    )


def _iter_numpy_rows(lists: pa.Array) -> Iterator[np.ndarray]:
    return (row.values.to_numpy(zero_copy_only=False) for row in lists)


def _hash_normalised_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of normalised word hashes for all texts, and the word count of each text."""
    token_lists = pc.utf8_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten().dictionary_encode()
    # Upper-casing first folds a final sigma to a regular one; a sharp s becomes "ss" to match its upper-case form.
    casefolded = pc.replace_substring(
        pc.utf8_lower(pc.utf8_upper(pc.utf8_normalize(tokens.dictionary, "NFKD"))),
        "ß",
        "ss",
    )
    cleaned = pc.replace_substring_regex(casefolded, r"[^\pL\pM\pN]+", "")
    words, words_per_token = split_words(
        pc.replace_substring_regex(cleaned, _UNSPACED_SCRIPT_PATTERN, r" \1 ")
    )

    token_ids = tokens.indices.to_numpy()
    offsets = (words_per_token.cumsum() - words_per_token)[token_ids]
    counts = words_per_token[token_ids]
    return hash_words(words)[ranges(offsets, counts)], np.diff(
        np.append(0, counts.cumsum())[token_lists.offsets.to_numpy()]
    )


def _broadcast_shingle_bitmap(shingles: DataFrame, n_bytes: int) -> Broadcast:
    """Broadcast a bitmap of ``shingle`` hashes. The low six bits select the bit and the rest select the 64-bit word."""
    bitmap = np.zeros(max(n_bytes // 8, 1), np.int64)
    mask = call_function(
        "shiftleft", lit(1).cast("long"), col("shingle").bitwiseAND(63).cast("int")
    )
    words = (
        shingles.groupBy(pmod(shiftright("shingle", 6), lit(len(bitmap))))
        .agg(bit_or(mask))
        .toArrow()
    )
    bitmap[words[0].to_numpy()] = words[1].to_numpy()
    return shingles.sparkSession.sparkContext.broadcast(bitmap)


def _find_candidate_passages(
    documents: DataFrame,
    bitmap: Broadcast,
    sizes_by_width: dict[int, list],
    min_percent: int,
) -> DataFrame:
    """Return document passages covering every window that could match, shingled at each ``width``."""

    def extract_passages(
        batch: pa.RecordBatch, shingles: np.ndarray, counts: np.ndarray, width: int
    ) -> pa.RecordBatch:
        doc_indices = np.arange(len(counts)).repeat(counts)
        doc_offsets = np.append(0, counts.cumsum())
        scores = (
            100
            * (bitmap.value[(shingles >> 6) % len(bitmap.value)] >> (shingles & 63) & 1)
            - min_percent
        )

        # A shingle is in a window with a non-negative score if some prefix sum after it is at least as high as
        # one before it. Subtract a large penalty at each document boundary so that no window crosses it.
        cum_scores = scores.cumsum() - doc_indices * (np.abs(scores).sum() + 1)
        positions = np.flatnonzero(
            np.minimum.accumulate(cum_scores - scores)
            <= np.maximum.accumulate(cum_scores[::-1])[::-1]
        )
        is_span_start = (np.diff(positions, prepend=-2) > 1) | (
            np.diff(doc_indices[positions], prepend=-1) > 0
        )
        starts, stops = (
            positions[is_span_start],
            positions[np.roll(is_span_start, -1)] + 1,
        )
        is_long_enough = stops - starts >= np.minimum(
            sizes_by_width[width][0], counts[doc_indices[starts]]
        )

        passage_bounds = [
            (
                start,
                min(
                    start + _PASSAGE_SHINGLES + sizes_by_width[width][-1] - 1, span_stop
                ),
            )
            for span_start, span_stop in zip(
                starts[is_long_enough], stops[is_long_enough]
            )
            for start in range(span_start, span_stop, _PASSAGE_SHINGLES)
        ]
        starts, stops = np.array(passage_bounds, np.int64).reshape(-1, 2).T
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices[starts]),
                "text_hash": batch["text_hash"].take(doc_indices[starts]),
                "first_word": starts - doc_offsets[doc_indices[starts]],
                "width": np.full(len(starts), width),
                "is_whole": stops - starts == counts[doc_indices[starts]],
                "shingles": pa.array(
                    [shingles[start:stop] for start, stop in passage_bounds],
                    pa.list_(pa.int64()),
                ),
            }
        )

    def scan_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SCAN_BYTES):
            word_hashes, n_words = _hash_normalised_words(batch["text"])
            for width in sizes_by_width:
                starts, stops, counts = word_windows(n_words, width)
                yield extract_passages(
                    batch, rolling_hashes(word_hashes, starts, stops), counts, width
                )

    texts = documents.select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("text_hash"),
        make_valid_utf8("text").alias("text"),
    )
    schema = "doc_id long, text_hash long, first_word long, width long, is_whole boolean, shingles array<long>"
    return texts.mapInArrow(scan_documents, schema).withColumn(
        "passage_key", xxhash64("is_whole", "shingles")
    )


def _collect_weighted_shingles(
    df: DataFrame, key: list[str], weights: DataFrame, max_weight: int
) -> DataFrame:
    """Return one row per key with its ``shingles``, their ``weights`` and ``known`` flags for benchmark membership."""
    deduplicated = df.select(*key, "shingles").dropDuplicates(key)
    exploded = deduplicated.select(
        *key, posexplode("shingles").alias("position", "shingle")
    )
    sorted_shingles = sort_array(collect_list(struct("position", "shingle", "weight")))
    return (
        lookup_join(exploded, weights, "shingle")
        .groupBy(*key)
        .agg(sorted_shingles.alias("ordered"))
        .select(
            *key,
            col("ordered.shingle").alias("shingles"),
            transform(
                "ordered.weight", lambda weight: coalesce(weight, lit(max_weight))
            ).alias("weights"),
            transform("ordered.weight", lambda weight: weight.isNotNull()).alias(
                "known"
            ),
        )
    )


def _full_text_fingerprint() -> Column:
    @arrow_udf("long")
    def fingerprint(shingles: pa.Array, weights: pa.Array) -> pa.Array:
        rows = zip(_iter_numpy_rows(shingles), _iter_numpy_rows(weights))
        return pa.array(
            [simhash_windows(*row, [0], [len(row[0])])[0] for row in rows], pa.int64()
        )

    return fingerprint("shingles", "weights")


def _window_fingerprints(
    passages: DataFrame, sizes_by_width: dict[int, list], min_percent: int
) -> DataFrame:
    """Fingerprint each window of the weighted passages that has an item's length and enough known shingles to match."""

    def fingerprint_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scalar_columns = (
                batch[name].to_pylist() for name in ("passage_key", "width", "is_whole")
            )
            array_columns = (
                _iter_numpy_rows(batch[name])
                for name in ("shingles", "weights", "known")
            )
            for key, width, is_whole, shingles, weights, known in zip(
                *scalar_columns, *array_columns
            ):
                window_sizes = np.array(sizes_by_width[width])
                is_valid_window = np.arange(len(shingles))[
                    :, None
                ] + window_sizes <= len(shingles)
                is_valid_window[0] |= is_whole
                starts, size_indices = is_valid_window.nonzero()
                stops = np.minimum(starts + window_sizes[size_indices], len(shingles))
                cum_scores = np.append(0, (100 * known - min_percent).cumsum())
                can_match = cum_scores[stops] >= cum_scores[starts]
                yield pa.record_batch(
                    {
                        "passage_key": np.full(np.count_nonzero(can_match), key),
                        "start": starts[can_match],
                        "n_words": window_sizes[size_indices[can_match]] + width - 1,
                        "fingerprint": simhash_windows(
                            shingles, weights, starts[can_match], stops[can_match]
                        ),
                    }
                )

    return passages.mapInArrow(
        fingerprint_windows,
        "passage_key long, start long, n_words long, fingerprint long",
    )


def _select_best_candidates(
    candidates: DataFrame, passages: DataFrame, items: DataFrame
) -> DataFrame:
    """Return the window ``length`` and ``best`` candidate per passage and item. ``rank`` is the negated similarity."""

    @arrow_udf("array<double>")
    def score_windows(
        starts: pa.Array,
        shingles: pa.Array,
        weights: pa.Array,
        item: pa.Array,
        item_weights: pa.Array,
    ) -> pa.Array:
        rows = zip(
            *map(_iter_numpy_rows, (starts, shingles, weights, item)),
            item_weights.to_numpy(),
        )
        return pa.array(
            [window_similarities(*row)[row_starts] for row_starts, *row in rows],
            pa.list_(pa.float64()),
        )

    def build_sort_key(window: Column, similarity: Column) -> Column:
        return struct(
            (-similarity).alias("rank"),
            window.start.alias("start"),
            window.distance.alias("distance"),
        )

    item_weight = aggregate(
        "weights", lit(0).cast("long"), lambda acc, weight: acc + weight
    )
    return (
        candidates.groupBy("passage_key", "item_key")
        .agg(collect_list(struct("start", "distance")).alias("windows"))
        .join(
            items.select(
                "item_key", col("shingles").alias("item"), item_weight.alias("total")
            ),
            "item_key",
        )
        .join(passages, "passage_key")
        .withColumn(
            "similarities",
            score_windows("windows.start", "shingles", "weights", "item", "total"),
        )
        .select(
            "passage_key",
            "item_key",
            (least(size("item"), size("shingles")) + col("width") - 1).alias("length"),
            array_min(zip_with("windows", "similarities", build_sort_key)).alias(
                "best"
            ),
        )
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and maximum similarity."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    contamination_stats = (
        find_contamination(documents, benchmark)
        .groupBy("doc_id")
        .agg(count("*").alias("n_items"), F.max("similarity").alias("similarity"))
    )
    return (
        documents.select("doc_id")
        .join(contamination_stats, "doc_id", "left")
        .select(
            "doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            "n_items",
            "similarity",
        )
        .fillna(0, ["n_items", "similarity"])
    )
