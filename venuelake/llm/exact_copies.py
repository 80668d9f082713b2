"""Two-pass exact text deduplication using only native Spark expressions.

The first pass adds each text's hash to a counting Bloom filter, which tasks build independently and merge
by summing. Counters that reach two form a standard Bloom filter of potentially duplicated hashes. The
second pass probes that filter with every row. Rows that miss are guaranteed to have unique text and skip
the shuffle; only the remaining candidates are shuffled and compared by SHA-256.

The filter is blocked (Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007):
each hash maps to one block, stored as a table row, and to one counter in each of that block's lanes.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    conv,
    count,
    least,
    lit,
    max_by,
    pmod,
    sha2,
    shiftleft,
    shiftright,
    struct,
    substring,
    try_sum,
    when,
)

from venuelake.llm.corpus import ascii_lower
from venuelake.operators.relational import lookup_join, with_computed_column
from venuelake.sources.workspace import materialize_with_count, release

# Each broadcast block takes about 32 bytes, and only blocks with a potential duplicate are broadcast.
MAX_BROADCAST_BLOCKS = 4_000_000

# These sizes give a false positive rate of about 1% (unique texts that are still shuffled).
_ROWS_PER_BLOCK = 4
_LANES = 4
_COUNTERS_PER_LANE = 12
_COUNTER_BITS = 5
_COUNTER_LOW_BITS_MASK = sum(
    1 << (_COUNTER_BITS * counter) for counter in range(_COUNTERS_PER_LANE)
)


class DuplicateBloomFilter:
    """A Bloom filter of the ``text_sha256`` values duplicated among ``n_rows`` rows, with no false negatives.

    Filters larger than ``max_broadcast_blocks`` blocks fall back to a shuffle join, with the same result.
    """

    def __init__(
        self,
        hashed: DataFrame,
        n_rows: int,
        max_broadcast_blocks: int = MAX_BROADCAST_BLOCKS,
    ):
        self._block = pmod(_hash_digits(0, 15), lit(n_rows // _ROWS_PER_BLOCK + 1))
        counter_indices = (
            _hash_digits(15 + 4 * lane, 4) % _COUNTERS_PER_LANE
            for lane in range(_LANES)
        )
        increments = [
            F.pow(lit(2), index * _COUNTER_BITS).cast("long")
            for index in counter_indices
        ]
        self._bits = _interleave_lanes(increments)

        lane_sums = [
            try_sum(increment).alias(f"lane_{lane}")
            for lane, increment in enumerate(increments)
        ]
        block_counts = hashed.groupBy(self._block.alias("block")).agg(
            count("*").alias("n_rows"), *lane_sums
        )
        lane_masks = [
            _duplicate_counter_mask(col(f"lane_{lane}")) for lane in range(_LANES)
        ]
        # With this many rows a counter may overflow into its neighbour, so flag the whole block as potential duplicates.
        may_overflow = col("n_rows") >= 2**_COUNTER_BITS
        blocks, n_blocks = materialize_with_count(
            block_counts.filter(may_overflow | (least(*lane_masks) != 0)).select(
                "block",
                when(may_overflow, -1)
                .otherwise(_interleave_lanes(lane_masks))
                .alias("repeated_bits"),
            )
        )
        self._blocks = broadcast(blocks) if n_blocks <= max_broadcast_blocks else blocks

    def split(self, hashed: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the input into candidate duplicates and rows whose hash is guaranteed to be unique."""
        joined = lookup_join(
            hashed.withColumn("block", self._block), self._blocks, "block"
        )
        is_candidate = (
            col("repeated_bits").bitwiseAND(self._bits).eqNullSafe(self._bits)
        )
        return joined.filter(is_candidate).select(hashed.columns), joined.filter(
            ~is_candidate
        ).select(hashed.columns)


def find_exact_duplicates(
    documents: DataFrame, max_broadcast_blocks: int = MAX_BROADCAST_BLOCKS
) -> DataFrame:
    """Group rows (``doc_id``, ``text``) whose texts are identical after ASCII lower-casing.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's largest id), ``group_size``, ``kept`` and
    the ``text_sha256`` of the lower-cased text. Each text is read once and never shuffled, so a very long text
    only has to fit in task memory.

    Null text is treated as empty, and null ids sort first. Duplicate rows are counted individually and are all
    marked ``kept`` if they have the largest id. Empty input returns no rows, and extra columns are ignored.
    """
    hashed, n_rows = materialize_with_count(
        documents.select("doc_id", _text_hash().alias("text_sha256"))
    )
    candidates, unique_rows = DuplicateBloomFilter(
        hashed, n_rows, max_broadcast_blocks
    ).split(hashed)
    groups = candidates.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    return (
        lookup_join(candidates, groups, "text_sha256")
        .unionByName(
            unique_rows.withColumns(
                {"keep_id": col("doc_id"), "group_size": lit(1).cast("long")}
            )
        )
        .withColumn("kept", col("doc_id").eqNullSafe(col("keep_id")))
        .select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    )


def drop_exact_duplicates(
    documents: DataFrame, max_broadcast_blocks: int = MAX_BROADCAST_BLOCKS
) -> DataFrame:
    """Keep one row with the largest id from each :func:`find_exact_duplicates` group, preserving all columns.

    Map-side aggregation reduces each group to one row per task before the shuffle, regardless of group size.
    """
    hashed, n_rows = materialize_with_count(
        documents.select(_text_hash().alias("text_sha256"))
    )
    bloom_filter = DuplicateBloomFilter(hashed, n_rows, max_broadcast_blocks)
    release(hashed)

    # Pack the input columns into a struct to avoid name collisions with the temporary columns.
    packed_rows = with_computed_column(
        documents.select("text", struct("*").alias("row")), "text_sha256", _text_hash()
    )
    candidates, unique_rows = bloom_filter.split(packed_rows.drop("text"))
    deduplicated = candidates.groupBy("text_sha256").agg(
        max_by("row", struct("row.doc_id")).alias("row")
    )
    return deduplicated.unionByName(unique_rows).select("row.*")


def _text_hash() -> Column:
    return sha2(ascii_lower(coalesce("text", lit(""))), 256)


def _hash_digits(start: int, length: int) -> Column:
    return conv(substring("text_sha256", start + 1, length), 16, 10).cast("long")


def _duplicate_counter_mask(lane: Column) -> Column:
    """Return a mask with the lowest bit set for each counter in the lane whose value is at least two."""
    higher_bits = (shiftright(lane, shift) for shift in range(1, _COUNTER_BITS))
    return reduce(lambda acc, bits: acc.bitwiseOR(bits), higher_bits).bitwiseAND(
        _COUNTER_LOW_BITS_MASK
    )


def _interleave_lanes(lanes: list[Column]) -> Column:
    """Pack the lanes into one integer. Each lane must use only the lowest bit of each counter."""
    return sum(shiftleft(bits, lane) for lane, bits in enumerate(lanes))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, retained document id and text hash of each document's exact-duplicate group."""
    return find_exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))


EXACT_DEDUP_SQL = """
WITH hashed AS (
    SELECT doc_id,
        sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept, text_sha256
FROM hashed
WINDOW copies AS (PARTITION BY text_sha256)
"""
