"""Group spelling variants by mapping each word to a much more frequent word at edit distance 1.

Each word is represented as a letter-count vector. An edit increments at most one count and decrements at
most one, so neighbours are within an L1 distance of two. Words of each length are indexed in a k-d tree,
which is probed by words of that length and the next using bounding-box pruning. Candidate pairs are then
verified with an exact edit-distance check.

The top levels of a tree are cells used as Spark shuffle keys, and a word is replicated only to the cells
within its search radius. Tasks build the lower levels. Cells that are still oversized, for example because
of anagrams, are split into tiles, so task memory is independent of data skew.

A vector is packed into a 64-bit integer: 32 unary-encoded counts, each capped at two. Coordinate collisions
and capped counts can only reduce distances, so there are no false negatives. In unary, a bounding box's
corners are the bitwise AND and OR of its points, and L1 distance equals Hamming distance.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    log2,
    pmod,
    regexp_extract_all,
    sequence,
    shiftleft,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from venuelake.llm.corpus import ascii_lower, ranges
from venuelake.operators.relational import lookup_join
from venuelake.sources.workspace import materialize, materialize_with_metrics, release

LATIN_WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"

_DIMENSIONS = 32
_BITS = (np.uint64(1) << np.arange(2 * _DIMENSIONS, dtype=np.uint64)).view(np.int64)
_LEAF_POINTS = 8
# Approximate number of letters compared per search batch.
_STEP_LETTERS = 2**20
_NEAR_WORDS_SCHEMA = "word string, n_near long, best_n long, best_word string"


def extract_words(documents: DataFrame, pattern: str = LATIN_WORD_PATTERN) -> DataFrame:
    """Explode each full text into ``(doc_id, word)`` rows, lowercasing A-Z. Null texts produce no rows."""
    words = documents.select(
        "doc_id", explode(regexp_extract_all("text", lit(pattern), 0)).alias("word")
    )
    return words.withColumn("word", ascii_lower(col("word")))


def group_variants(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    ratio: int = 5,
    tile_letters: int = 400_000,
) -> DataFrame:
    """Map each ``word`` with at least ``min_length`` code points and ``min_count`` rows to its canonical spelling.

    Two such words are *neighbours* if they differ by exactly one inserted, deleted or substituted code point.
    A word's ``form`` is its most frequent neighbour (the first in code-point order on ties), provided that it
    is at least ``ratio`` times as frequent. Returns ``word``, ``form``, ``root`` (the end of the chain of
    forms, or the word itself if it has no form), the word's count ``n``, its neighbour count ``n_near`` and
    the form's count ``form_n``.

    Each task holds two tiles of about ``tile_letters`` letters, and a very long word counts as one full tile.
    Tile size does not affect the result. Every row counts as an occurrence, including duplicates. Null and
    empty words are dropped, empty input gives an empty result, and extra columns are ignored.
    """
    if ratio <= 1:
        raise ValueError(
            "ratio must be above 1, or two words could be each other's form"
        )
    words = materialize(
        occurrences.filter(F.length("word") >= max(min_length, 1))
        .groupBy("word")
        .agg(count("*").alias("n"))
        .filter(col("n") >= min_count)
        .withColumns({"length": F.length("word"), "vector": letter_counts(col("word"))})
    )
    neighbour_stats = (
        _build_tile_pairs(words, tile_letters)
        .groupBy("tree", "cell", "stored_tile", "probing_tile")
        .applyInArrow(_find_near_words, _NEAR_WORDS_SCHEMA)
        .groupBy("word")
        .agg(
            F.sum("n_near").alias("n_near"),
            F.min(struct(-col("best_n"), "best_word", "best_n")).alias("best"),
        )
    )
    form = when(col("best.best_n") >= ratio * col("n"), col("best"))
    word_forms = materialize(
        words.join(neighbour_stats, "word", "left").select(
            "word",
            form.best_word.alias("form"),
            "n",
            zeroifnull("n_near").alias("n_near"),
            form.best_n.alias("form_n"),
        )
    )
    release(words)
    with_roots = word_forms.join(_resolve_roots(word_forms), "word", "left")
    return with_roots.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def letter_counts(word: Column) -> Column:
    """Return a word's letter-count vector. Each coordinate's low bit marks one occurrence and its high bit a second."""

    def increment_count(vector: Column, bit: Column) -> Column:
        return vector.bitwiseOR(bit).bitwiseOR(shiftleft(vector.bitwiseAND(bit), 1))

    bits = transform(
        split(word, ""),
        lambda letter: get(lit(_BITS), F.ascii(letter) % _DIMENSIONS * 2),
    )
    return aggregate(bits, lit(0).cast("long"), increment_count)


def _choose_top_splits(words: DataFrame, tile_letters: int) -> DataFrame:
    """Choose the most balanced split bits for the top levels of each ``tree`` (one per word length)."""
    grouped_bits = words.select(
        "length", "vector", explode(lit(_BITS)).alias("bit")
    ).groupBy("length", "bit")
    has_bit = col("vector").bitwiseAND(col("bit")) != 0
    bit_counts = grouped_bits.agg(count("*").alias("n"), count_if(has_bit).alias("set"))
    imbalance = F.abs(2 * col("set") - col("n"))
    ranked_bits = sort_array(
        collect_list(when(imbalance < col("n"), struct(imbalance, "bit")))
    )["bit"]
    depth = greatest(
        ceil(log2(F.max("n") * col("length") / tile_letters)), lit(0)
    ).cast("int")
    trees = bit_counts.groupBy("length").agg(
        F.slice(ranked_bits, 1, depth).alias("splits")
    )
    return trees.withColumnRenamed("length", "tree")


def _build_tile_pairs(words: DataFrame, tile_letters: int) -> DataFrame:
    """Emit each word as a *stored* row in its home cell and a *probing* row in every non-empty cell in search range.

    Both sides of a cell are split into tiles, and every stored tile is paired with every probing tile.
    """
    vector = col("vector")
    is_same_length = col("tree") == col("length")
    set_bits = F.filter("splits", lambda bit: vector.bitwiseAND(bit) != 0)
    home_cell = aggregate(
        "held", lit(0).cast("long"), lambda cell, bit: cell.bitwiseOR(bit)
    )
    # A deletion only removes a letter, while a substitution also adds one.
    unset_bits = F.filter(
        "splits", lambda bit: is_same_length & (vector.bitwiseAND(bit) == 0)
    )
    is_home_cell = is_same_length & (col("lost") == 0) & (col("gained") == 0)
    probes = words.withColumn("tree", explode(array("length", col("length") - 1)))
    assignments = (
        lookup_join(probes, _choose_top_splits(words, tile_letters), "tree", "inner")
        .withColumn("held", set_bits)
        .withColumn("lost", explode(array_append("held", lit(0).cast("long"))))
        .withColumn("gained", explode(array_append(unset_bits, lit(0).cast("long"))))
        .withColumn("cell", home_cell.bitwiseXOR(col("lost")).bitwiseOR(col("gained")))
        .withColumn(
            "is_stored", explode(array_distinct(array(lit(False), is_home_cell)))
        )
    )
    assignments = materialize(
        assignments.select("tree", "cell", "is_stored", "word", "n", "length", "vector")
    )

    def count_tiles(is_on_side: Column) -> Column:
        return ceil(
            F.sum(when(is_on_side, least("length", lit(tile_letters)))) / tile_letters
        )

    def assign_tiles(is_on_side: Column, tile_count_col: str) -> Column:
        tile_id = pmod(xxhash64("word"), tile_count_col)
        return explode(
            when(is_on_side, array(tile_id)).otherwise(
                sequence(lit(0), col(tile_count_col) - 1)
            )
        )

    is_stored = col("is_stored")
    tile_counts = assignments.groupBy("tree", "cell").agg(
        count_tiles(is_stored).alias("stored_tiles"),
        count_tiles(~is_stored).alias("probing_tiles"),
    )
    return (
        lookup_join(
            assignments,
            tile_counts.filter(col("stored_tiles") > 0),
            ["tree", "cell"],
            "inner",
        )
        .withColumn("stored_tile", assign_tiles(is_stored, "stored_tiles"))
        .withColumn("probing_tile", assign_tiles(~is_stored, "probing_tiles"))
        .drop("stored_tiles", "probing_tiles")
    )


def _find_near_words(tiles: pa.Table) -> pa.Table:
    """Return each word's neighbour count and most frequent neighbour within a tile pair."""
    # After this sort, a word's most frequent neighbour is the one with the lowest row index.
    tiles = tiles.sort_by([("n", "descending"), ("word", "ascending")])
    length = tiles["tree"][0].as_py()
    vectors = tiles["vector"].to_numpy()
    is_stored = tiles["is_stored"].to_numpy()
    lengths = tiles["length"].to_numpy()
    n_near = np.zeros(len(tiles), np.int64)
    best_rows = np.full(len(tiles), len(tiles) - 1)

    def get_code_points(rows: np.ndarray, width: int) -> np.ndarray:
        joined = "".join(tiles["word"].take(rows).to_pylist())
        return np.frombuffer(joined.encode("utf-32-le"), np.uint32).reshape(-1, width)

    def record_matches(rows: np.ndarray, neighbour_rows: np.ndarray) -> None:
        np.add.at(n_near, rows, 1)
        np.minimum.at(best_rows, rows, neighbour_rows)

    stored_rows = np.flatnonzero(is_stored)
    tree = CountTree(vectors[stored_rows])
    stored_letters = get_code_points(stored_rows, length)
    for probe_length in (length, length + 1):
        probe_rows = np.flatnonzero(~is_stored & (lengths == probe_length))
        probe_letters = get_code_points(probe_rows, probe_length)
        is_substitution = probe_length == length
        for probes, points in tree.search(
            vectors[probe_rows], is_substitution, _STEP_LETTERS // probe_length + 1
        ):
            is_match = one_edit_apart(probe_letters[probes], stored_letters[points])
            probe_matches = probe_rows[probes[is_match]]
            stored_matches = stored_rows[points[is_match]]
            record_matches(probe_matches, stored_matches)
            # Same-length pairs are found in both directions, but a word never probes for longer words.
            if not is_substitution:
                record_matches(stored_matches, probe_matches)
    stats = {
        "n_near": n_near,
        "best_n": tiles["n"].take(best_rows),
        "best_word": tiles["word"].take(best_rows),
    }
    return pa.table({"word": tiles["word"], **stats}).filter(pc.field("n_near") > 0)


def one_edit_apart(longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Check row by row whether two code-point arrays differ by one substitution (equal widths) or one deletion."""
    mismatches = longer[:, : shorter.shape[1]] != shorter
    if longer.shape == shorter.shape:
        return np.count_nonzero(mismatches, axis=1) == 1
    return ~(
        np.logical_or.accumulate(mismatches, axis=1) & (longer[:, 1:] != shorter)
    ).any(axis=1)


class CountTree:
    """A k-d tree over :func:`letter_counts` vectors. Each node splits on its most balanced bit."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.arange(len(vectors))
        has_bit = vectors[:, None] & _BITS != 0
        spans, nodes = [(0, len(vectors))], []
        # Appending during iteration builds the tree breadth-first, so siblings get consecutive indices.
        for start, stop in spans:
            rows, first_child = self.order[start:stop], 0
            low = np.bitwise_and.reduce(vectors[rows])
            high = np.bitwise_or.reduce(vectors[rows])
            if len(rows) > _LEAF_POINTS and low != high:
                right_mask = has_bit[
                    rows, np.abs(2 * has_bit[rows].sum(axis=0) - len(rows)).argmin()
                ]
                self.order[start:stop] = np.concatenate(
                    [rows[~right_mask], rows[right_mask]]
                )
                middle = stop - np.count_nonzero(right_mask)
                first_child = len(spans)
                spans += [(start, middle), (middle, stop)]
            nodes.append((start, stop - start, low, high, first_child))
        self.starts, self.sizes, self.lows, self.highs, self.first_children = np.array(
            nodes, np.int64
        ).T.copy()
        self.vectors = vectors[self.order]

    def search(
        self, vectors: np.ndarray, may_gain: bool, step: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of query vectors and the points within their range, in batches of about ``step`` pairs.

        A point is in range if it can be obtained by removing at most one letter and, if ``may_gain``, adding at most one.
        """

        def is_in_range(
            probes: np.ndarray, lows: np.ndarray, highs: np.ndarray
        ) -> np.ndarray:
            probe_vectors = vectors[probes]
            removed = probe_vectors & ~highs
            added = lows & ~probe_vectors
            return (
                removed & (removed - 1) | (added & (added - 1) if may_gain else added)
            ) == 0

        frontier = [(np.arange(len(vectors)), np.zeros(len(vectors), np.int64))]
        while frontier:
            probes, nodes = frontier.pop()
            should_visit = is_in_range(probes, self.lows[nodes], self.highs[nodes])
            probes, nodes = probes[should_visit], nodes[should_visit]
            children = self.first_children[nodes]

            internal = np.flatnonzero(children)
            for start in range(0, len(internal), step):
                batch = internal[start : start + step]
                frontier.append(
                    (probes[batch].repeat(2), (children[batch, None] + (0, 1)).ravel())
                )

            leaves = np.flatnonzero(children == 0)
            for batch in np.split(
                leaves,
                np.flatnonzero(np.diff(self.sizes[nodes[leaves]].cumsum() // step)) + 1,
            ):
                sizes = self.sizes[nodes[batch]]
                leaf_probes = probes[batch].repeat(sizes)
                points = ranges(self.starts[nodes[batch]], sizes)
                is_match = is_in_range(
                    leaf_probes, self.vectors[points], self.vectors[points]
                )
                yield leaf_probes[is_match], self.order[points[is_match]]


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Find the ``root`` of each word with a form by pointer jumping. Counts rise along a chain, bounding its length."""
    roots = materialize(
        word_forms.filter(col("form").isNotNull()).select(
            "word", col("form").alias("root")
        )
    )
    while True:
        next_hops = roots.select(
            col("word").alias("root"), col("root").alias("further")
        )
        updated = lookup_join(
            roots.select("word", "root"), next_hops, "root"
        ).withColumn("root", coalesce("further", "root"))
        previous, (roots, metrics) = roots, materialize_with_metrics(
            updated, moved=count("further")
        )
        release(previous)
        if not metrics["moved"]:
            return roots.select("word", "root")
