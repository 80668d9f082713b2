"""Near-duplicate detection: an exact Jaccard self-join on word shingles, followed by connected components.

Shingles are hashed into buckets, and each set is represented by its vector of bucket counts. The overlap
of two sets is at most the sum of their element-wise minima. The same bound against a bounding box's upper
corner holds for all sets in the box, so an R-tree can prune whole subtrees. The remaining candidates are
verified exactly (Zhang et al., "An Efficient Framework for Exact Set Similarity Search Using Tree
Structure Indexes", 2017).

A corpus does not fit in one tree, so the job first assigns sets to blocks such that every matching pair
shares a block, then indexes each block separately. No step samples, caps or approximates, apart from
identifying a shingle by its 64-bit hash.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from venuelake.llm.corpus import (
    PARTIAL_COUNTS_SCHEMA,
    SHARD_BYTES,
    TOTAL_COUNTS_SCHEMA,
    add_up_bucket,
    lookup_corpus_counts,
    count_in_shard,
    freeing_shuffles,
    hash_words,
    rolling_hashes,
    shard_documents,
    split_words,
    word_windows,
)
from venuelake.operators.graph import find_component_roots
from venuelake.sources.workspace import materialize, release

_FANOUT = 16
# Fixed weight added to each set's shingle count, so that a tile of tiny sets also has a bounded row count.
_SET_OVERHEAD = 64


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    tile_shingles: int = 250_000,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``shingle_words``
    words is a single shingle. Returns one row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the lowest id in the connected component. Each task compares two tiles of about
    ``tile_shingles`` shingles; neither that nor ``shard_bytes`` affects the result.

    Null or blank text matches nothing. Rows with a null ``doc_id`` also match nothing and get a null
    ``component_id``. Rows with the same id are in the same component. Extra columns are ignored. A very long
    text stays in one shard, where it needs about fifteen times its size, and its shingles fill a whole tile.
    """
    with freeing_shuffles(documents.sparkSession):
        profiles, sets, tiled_sets = _build_tiled_sets(
            documents, shingle_words, min_percent, tile_shingles, shard_bytes
        )
        roots = _find_block_components(tiled_sets, sets, min_percent, tile_shingles)

        components = sets.join(roots, col("set_id") == col("id"), "left").select(
            "set_digest", coalesce("root", "set_id").alias("component_id")
        )
        clustered_docs = profiles.join(components, col("digest") == col("set_digest"))
        singletons = profiles.filter(col("digest").isNull()).withColumn(
            "component_id", col("doc_id")
        )
        columns = ["doc_id", "n_shingles", "component_id"]
        groups = materialize(
            clustered_docs.select(columns).unionByName(singletons.select(columns))
        )
    release(profiles, sets, tiled_sets, roots)
    return groups


def find_similar_pairs(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    tile_shingles: int = 250_000,
    shard_bytes: int = SHARD_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of *equivalence classes*, and the class membership of each row.

    A class holds exact duplicates, or pages from one template: its rows all match each other and are
    equally similar to any other row. Its id is its lowest ``doc_id``. The first DataFrame has ``left_id``,
    a higher ``right_id`` and their exact ``similarity``. The second has one row per input row: ``doc_id``,
    ``n_shingles``, ``class_id`` and ``n_links``, the number of other rows it matches.

    The number of pairs is quadratic in cluster size, so prefer :func:`near_duplicate_groups` when only the
    clusters are needed. Text, nulls and extra columns are handled as in that function. Repeated rows match
    like any other duplicates, and classes that end up with the same id are merged.
    """

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = TilePair(pa.Table.from_batches(list(batches)), min_percent)
        ids, sizes = tiles.labels, tiles.sizes
        for probe in tiles.probing:
            candidates = tiles.survivors(probe)
            # A tile joined with itself yields each pair in both orders, so keep only one.
            candidates = candidates[
                (
                    ids[candidates] > ids[probe]
                    if tiles.is_one_tile
                    else ids[candidates] != ids[probe]
                )
            ]
            overlaps = np.array(
                [tiles.overlap(probe, candidate) for candidate in candidates], np.int64
            )
            union_sizes = sizes[probe] + sizes[candidates] - overlaps
            pair_ids = {
                "left_id": np.minimum(ids[candidates], ids[probe]),
                "right_id": np.maximum(ids[candidates], ids[probe]),
            }
            scored_pairs = pa.record_batch(
                {**pair_ids, "similarity": overlaps / union_sizes}
            )
            yield scored_pairs.filter(100 * overlaps >= min_percent * union_sizes)

    with freeing_shuffles(documents.sparkSession):
        profiles, sets, tiled_sets = _build_tiled_sets(
            documents, shingle_words, min_percent, tile_shingles, shard_bytes
        )
        pairs = materialize(
            _group_by_tile_pair(
                tiled_sets.withColumns(
                    {"component": col("set_id"), "n_partners": col("n_tiles")}
                ),
                sets,
            )
            .applyInArrow(
                generate_pairs, "left_id long, right_id long, similarity double"
            )
            .groupBy("left_id", "right_id")
            .agg(F.max("similarity").alias("similarity"))
        )
        # Each row matches all rows of the matching classes, plus the other rows of its own class.
        link_counts = (
            pairs.select(
                col("left_id").alias("class_id"), col("right_id").alias("set_id")
            )
            .union(pairs.select("right_id", "left_id"))
            .union(sets.select(col("set_id").alias("class_id"), "set_id").distinct())
            .join(sets, "set_id")
            .groupBy("class_id")
            .agg((F.sum("n_rows") - 1).alias("n_links"))
        )
        classes = sets.join(link_counts, col("set_id") == col("class_id")).select(
            "set_digest", "class_id", "n_links"
        )
        candidate_docs = profiles.join(classes, col("digest") == col("set_digest"))
        singletons = profiles.filter(col("digest").isNull()).withColumns(
            {"class_id": col("doc_id"), "n_links": lit(0)}
        )
        columns = ["doc_id", "n_shingles", "class_id", "n_links"]
        membership = materialize(
            candidate_docs.select(columns).unionByName(singletons.select(columns))
        )
    release(profiles, sets, tiled_sets)
    return pairs, membership


def _build_tiled_sets(
    documents: DataFrame,
    shingle_words: int,
    min_percent: int,
    tile_shingles: int,
    shard_bytes: int,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Materialize the document profiles, the distinct shingle sets, and each set's tile assignment per block."""
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be above 0 and at most 100")
    profiles = materialize(
        _build_shingle_profiles(
            documents.select("doc_id", "text"), shingle_words, min_percent, shard_bytes
        )
    )
    sets = materialize(
        profiles.filter(col("digest").isNotNull())
        .groupBy(col("digest").alias("set_digest"))
        .agg(
            F.min("doc_id").alias("set_id"),
            count("*").alias("n_rows"),
            first("n_shingles").alias("size"),
            first("shingles").alias("shingles"),
        )
    )
    blocks = materialize(_blocks(sets, min_percent))

    size, n_shared = col("size"), col("n_shared")
    same_block = col("block").eqNullSafe(col("sized_block"))
    # In a matching pair, the smaller set has enough shared shingles to match a set of its own size, and both have
    # enough to match the smallest such set in the block. This prunes blocks whose members all differ too much.
    min_sizes = (
        blocks.filter(100 * n_shared >= min_percent * (2 * size - n_shared))
        .groupBy(col("block").alias("sized_block"))
        .agg(F.min(size).alias("smallest"))
    )
    members = (
        blocks.join(min_sizes, same_block)
        .filter(100 * n_shared >= min_percent * (size + col("smallest") - n_shared))
        .select("block", "set_id", (n_shared + _SET_OVERHEAD).alias("weight"))
    )
    tile_counts = members.groupBy(col("block").alias("sized_block")).agg(
        ceil(F.sum("weight") / tile_shingles).alias("n_tiles")
    )
    tile = pmod(xxhash64("set_id"), "n_tiles")
    tiled_sets = materialize(
        members.join(tile_counts, same_block)
        .withColumn("tile", tile)
        .drop("sized_block")
    )
    release(blocks)
    return profiles, sets, tiled_sets


def _build_shingle_profiles(
    documents: DataFrame, shingle_words: int, min_percent: int, shard_bytes: int
) -> DataFrame:
    """Return each document's set size and, if it could match another, its shared shingles, rarest first.

    A shingle unique to one document cannot be in any intersection, so documents with too many of them
    are ruled out here. Documents with the same ``digest`` match each other and the same other documents.
    """
    shards, n_shards, n_tasks = shard_documents(documents, shard_bytes)

    def build_shingle_sets(shard: pa.Table) -> list[np.ndarray]:
        words, n_words = split_words(pc.ascii_lower(shard["text"].combine_chunks()))
        starts, stops, n_windows = word_windows(n_words, shingle_words, keep_short=True)
        hashes_by_doc = np.split(
            rolling_hashes(hash_words(words), starts, stops), n_windows.cumsum()[:-1]
        )
        return [
            np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
            for hashes in map(np.sort, hashes_by_doc)
        ]

    def get_buckets_and_keys(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        # 32-bit keys halve the shuffle size. A collision can only overestimate a frequency, so no match is lost.
        shingles = np.concatenate(sets)
        return (shingles >> 32) % n_shards, shingles.astype(np.int32)

    def count_shingles(shard: pa.Table) -> pa.Table:
        return count_in_shard(
            shard["shard"][0].as_py(), *get_buckets_and_keys(build_shingle_sets(shard))
        )

    def profile_shard(shard: pa.Table, totals: pa.Table) -> pa.Table:
        sets = build_shingle_sets(shard)
        sizes = np.array([len(shingles) for shingles in sets])
        frequencies = np.split(
            lookup_corpus_counts(totals, *get_buckets_and_keys(sets)),
            sizes.cumsum()[:-1],
        )
        digests = [None] * len(sets)
        shared_sets = [None] * len(sets)
        for row in np.flatnonzero(shard["doc_id"].is_valid().to_numpy() & (sizes > 0)):
            size = int(sizes[row])
            n_shared = np.count_nonzero(frequencies[row] > 1)
            if 100 * n_shared >= min_percent * size:
                shared_sets[row] = sets[row][
                    np.argsort(frequencies[row], kind="stable")[-n_shared:]
                ]
                # Pages from one template differ only in unique shingles, so deduplicate them like exact copies.
                matches_same_template = 100 * n_shared >= min_percent * (
                    2 * size - n_shared
                )
                digests[row] = xxhash.xxh3_128_digest(
                    shared_sets[row] if matches_same_template else sets[row], seed=size
                )
        return pa.table(
            {
                "doc_id": shard["doc_id"].cast(pa.int64()),
                "n_shingles": sizes,
                "digest": pa.array(digests, pa.binary()),
                "shingles": pa.array(shared_sets, pa.list_(pa.int64())),
            }
        )

    totals = (
        shards.groupBy("shard")
        .applyInArrow(count_shingles, PARTIAL_COUNTS_SCHEMA.format(key_type="int"))
        .repartitionById(n_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(add_up_bucket, TOTAL_COUNTS_SCHEMA)
        .repartitionById(n_tasks, "shard")
    )
    schema = "doc_id long, n_shingles long, digest binary, shingles array<long>"
    return (
        shards.groupBy("shard")
        .cogroup(totals.groupBy("shard"))
        .applyInArrow(profile_shard, schema)
    )


def _blocks(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return ``(block, set_id, size, n_shared)`` rows such that every matching pair of sets shares a block.

    Uses prefix filtering: matching sets share one of their rarest shingles (their *prefix*), so any function
    of that shingle is a valid blocking key. The key used here keeps a near-duplicate cluster in one block
    rather than one per shingle: a shingle's *anchor* is the lowest-id set with that shingle in its prefix,
    and its block is the lowest anchor of that set.
    """
    min_overlap = ceil(col("size") * min_percent / 100)
    prefix = F.slice("shingles", 1, (F.size("shingles") - min_overlap + 1).cast("int"))
    member_columns = ["set_id", "size", "n_shared"]
    postings = sets.withColumn("n_shared", F.size("shingles")).select(
        *member_columns, explode(prefix).alias("shingle")
    )
    anchors = (
        postings.groupBy(col("shingle").alias("shared_shingle"))
        .agg(F.min("set_id").alias("anchor"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    # Null-safe equality forces a separate shuffle on each side. Without it, adaptive query execution
    # cannot split a skewed key in a join against an aggregate.
    set_anchors = (
        postings.join(anchors, col("shingle").eqNullSafe(col("shared_shingle")))
        .select(*member_columns, "anchor")
        .distinct()
    )
    anchor_blocks = set_anchors.groupBy(col("set_id").alias("anchor_id")).agg(
        F.min("anchor").alias("block")
    )
    return (
        set_anchors.join(anchor_blocks, col("anchor").eqNullSafe(col("anchor_id")))
        .select("block", *member_columns)
        .distinct()
    )


def _find_block_components(
    tiled_sets: DataFrame, sets: DataFrame, min_percent: int, tile_shingles: int
) -> DataFrame:
    """Return ``(id, root)`` for every set whose connected component contains a lower id.

    The first pass joins a block's first tile with every tile, which fully resolves a small block and connects
    most of a large cluster. The second joins the sets still outside their block's largest component with all
    remaining sets, so sets that are already connected are never compared.
    """

    def link_tiles(tile_pair: pa.Table) -> pa.Table:
        """Merge the components of matching sets, emitting at most one edge per set however many pairs match."""
        tiles = TilePair(tile_pair, min_percent)
        labels, sizes = tiles.labels.copy(), tiles.sizes
        for probe in tiles.probing:
            if (labels[tiles.indexed] == labels[probe]).all():
                continue
            candidates = tiles.survivors(probe)
            for candidate in candidates[labels[candidates] != labels[probe]]:
                if labels[candidate] != labels[probe]:
                    overlap = tiles.overlap(probe, candidate)
                    if 100 * overlap >= min_percent * (
                        sizes[probe] + sizes[candidate] - overlap
                    ):
                        lower, higher = sorted((labels[probe], labels[candidate]))
                        labels[labels == higher] = lower
        return pa.table({"id": tiles.labels, "root": labels}).filter(
            tiles.labels != labels
        )

    first_pass = tiled_sets.withColumns(
        {
            "component": col("set_id"),
            "n_partners": when(col("tile") == 0, col("n_tiles")).otherwise(1),
        }
    )
    roots = find_component_roots(
        _group_by_tile_pair(first_pass, sets).applyInArrow(
            link_tiles, "id long, root long"
        )
    )

    remaining_sets = tiled_sets.filter(col("tile") > 0)
    if not remaining_sets.isEmpty():
        remaining_sets = remaining_sets.join(
            roots, col("set_id") == col("id"), "left"
        ).select(
            "block", "set_id", "weight", coalesce("root", "set_id").alias("component")
        )
        unresolved_blocks = (
            remaining_sets.groupBy(col("block").alias("sized_block"), "component")
            .agg(F.sum("weight").alias("total"))
            .groupBy("sized_block")
            .agg(
                max_by("component", struct("total", "component")).alias(
                    "main_component"
                ),
                ceil(F.max("total") / tile_shingles).alias("main_tiles"),
                ceil((F.sum("total") - F.max("total")) / tile_shingles).alias(
                    "stray_tiles"
                ),
            )
            .filter(col("stray_tiles") > 0)
        )
        n_minor_tiles = col("stray_tiles")
        n_main_tiles = col("main_tiles")
        in_minor_component = col("component") != col("main_component")
        salt = xxhash64("set_id")
        second_pass = remaining_sets.join(
            unresolved_blocks, col("block").eqNullSafe(col("sized_block"))
        ).withColumns(
            {
                "tile": when(in_minor_component, pmod(salt, n_minor_tiles)).otherwise(
                    n_minor_tiles + pmod(salt, n_main_tiles)
                ),
                "n_partners": when(
                    in_minor_component, n_minor_tiles + n_main_tiles
                ).otherwise(n_minor_tiles),
            }
        )
        edges = _group_by_tile_pair(second_pass, sets).applyInArrow(
            link_tiles, "id long, root long"
        )
        first_pass_roots = roots
        roots = find_component_roots(roots.unionByName(edges))
        release(first_pass_roots)
    return roots


def _group_by_tile_pair(members: DataFrame, sets: DataFrame) -> GroupedData:
    """Group sets by tile pair, pairing each member's ``tile`` with the first ``n_partners`` tiles of its block."""
    partner = explode(sequence(lit(0), col("n_partners") - 1))
    return (
        members.join(sets, "set_id")
        .select(
            "block", "tile", "component", "size", "shingles", partner.alias("partner")
        )
        .withColumns(
            {
                "indexed_tile": least("tile", "partner"),
                "probing_tile": greatest("tile", "partner"),
            }
        )
        .groupBy("block", "indexed_tile", "probing_tile")
    )


class TilePair:
    """The sets of two tiles in a block. The lower tile is ``indexed`` in an R-tree and the higher is ``probing`` it."""

    def __init__(self, tile_pair: pa.Table, min_percent: int):
        self.min_percent = min_percent
        self.sets = [shingles.values.to_numpy() for shingles in tile_pair["shingles"]]
        self.labels = tile_pair["component"].to_numpy()
        self.sizes = tile_pair["size"].to_numpy()
        tiles = tile_pair["tile"].to_numpy()
        partners = tile_pair["partner"].to_numpy()
        self.indexed = np.flatnonzero(tiles <= partners)
        self.probing = np.flatnonzero(tiles >= partners)
        self.is_one_tile = tiles[0] == partners[0]

        # With twice as many buckets as the average set has shingles, collisions hide few differences between sets.
        n_buckets = 2 * sum(map(len, self.sets)) // len(self.sets)
        points = np.array(
            [
                np.bincount(shingles % n_buckets, minlength=n_buckets)
                for shingles in self.sets
            ]
        )
        self.points = points.astype(np.min_scalar_type(points.max()))
        self.tree = CountVectorTree(self.points[self.indexed], self.sizes[self.indexed])

    def survivors(self, probe: int) -> np.ndarray:
        return self.indexed[
            self.tree.search(self.points[probe], self.sizes[probe], self.min_percent)
        ]

    def overlap(self, left: int, right: int) -> int:
        return len(
            np.intersect1d(self.sets[left], self.sets[right], assume_unique=True)
        )


class CountVectorTree:
    """A bulk-loaded R-tree over count vectors.

    The children of node ``n`` start at index ``n * _FANOUT`` in the next level, and the leaf level holds
    the points. Each node stores the inputs to the similarity bound: the upper corner of its bounding box,
    and the maximum coordinate sum and minimum set size in its subtree.
    """

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        totals = points.sum(axis=1, dtype=np.int64)
        self.order = self._packing_order(
            np.column_stack([totals, points]), np.arange(len(points))
        )
        self.levels = [(points[self.order], totals[self.order], sizes[self.order])]
        while len(self.levels[0][0]) > _FANOUT:
            corners, totals, sizes = self.levels[0]
            starts = np.arange(0, len(corners), _FANOUT)
            reduce_max = np.maximum.reduceat
            reduce_min = np.minimum.reduceat
            self.levels.insert(
                0,
                (
                    reduce_max(corners, starts),
                    reduce_max(totals, starts),
                    reduce_min(sizes, starts),
                ),
            )

    def _packing_order(self, points: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Order rows by recursively bisecting the widest dimension, at powers of two to align with node boundaries."""
        if len(rows) <= _FANOUT:
            return rows
        split_dim = np.ptp(points[rows], axis=0).argmax()
        halves = np.split(
            rows[np.argsort(points[rows, split_dim])],
            [2 ** ((len(rows) - 1).bit_length() - 1)],
        )
        return np.concatenate([self._packing_order(points, half) for half in halves])

    def search(self, point: np.ndarray, size: int, min_percent: int) -> np.ndarray:
        """Return the indices of the points whose similarity upper bound is at least ``min_percent``."""
        nodes = np.zeros(1, np.int64)
        for corners, totals, sizes in self.levels:
            nodes = (nodes[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
            nodes = nodes[nodes < len(corners)]
            max_overlap = np.minimum(
                np.minimum(corners[nodes], point).sum(axis=1, dtype=np.int64),
                totals[nodes],
            )
            min_union_size = size + np.maximum(sizes[nodes] - max_overlap, 0)
            nodes = nodes[100 * max_overlap >= min_percent * min_union_size]
        return self.order[nodes]


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's distinct 5-word shingle count and its cluster at an 80% Jaccard threshold."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicate_groups(documents, shingle_words=5, min_percent=80)
