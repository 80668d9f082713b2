"""Approximate nearest neighbour search by inner product, using a robust-pruned directed graph per shard.

Vectors are hash-partitioned into shards sized to fit in worker memory. Within a shard, a greedy search finds
candidate neighbours for each inserted point, and pruning keeps a diverse subset (Subramanya et al., "DiskANN",
2019). Each shard then tunes its beam width against brute-force ground truth to reach the target recall.
A query runs a beam search of that width in every shard, and Spark merges the per-shard results.

The inner product is not a metric, so edges are selected by the distance between L2-normalized vectors.
Queries traverse the graph by inner product. Entry points include the largest-norm vectors, which most often
rank highest.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    count,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from venuelake.llm.corpus import MAX_TASKS
from venuelake.operators.relational import with_computed_column
from venuelake.sources.workspace import materialize

# Target size of a shard (vectors and edges) or a query block. A worker needs about four times as much memory.
SHARD_BYTES = 128 * 2**20

_NODE_OVERHEAD_BYTES = 512
# Shards are split to keep all cores busy, but not below this size.
_MIN_SHARD_ROWS = 4096

_INDEX_SCHEMA = (
    "shard int, dimensions int, node int, vec_ids array<long>, embedding array<double>, "
    "neighbours array<int>, is_entry boolean, beam_width int, recall double"
)
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Use multiple entry points so that a search cannot get stuck in one dense cluster.
_ENTRY_POINTS = 32
_LONGEST_ENTRY_POINTS = 96
# Number of searches run in lockstep so that NumPy can vectorize them.
_BATCH_SIZE = 256
_SLOTS_PER_BATCH = 2**18
# Each search step expands 1 / _STEPS_PER_BEAM of the beam.
_STEPS_PER_BEAM = 8
# Number of vector components gathered per chunk, sized to fit in the CPU cache.
_CACHED_FLOATS = 2**17
# The k at which recall is measured, counted across all shards.
_PROBED_NEIGHBOURS = 20

# A beam slot packs into one integer, from high to low bits: score (descending), node index, expanded flag.
_EMPTY_SLOT = np.iinfo(np.int64).max


def build_index(
    vectors: DataFrame,
    shard_rows: int | None = None,
    degree: int = 32,
    beam_width: int = 32,
    alpha: float = 1.2,
    recall: float = 0.95,
) -> DataFrame:
    """Index every valid row of ``vectors`` (``vec_id``, ``embedding``). The result can be saved and reused.

    Each index row is a node in a shard's graph: a distinct vector, the ids that share it, and up to ``degree``
    outgoing edges. An edge is pruned if a selected neighbour is ``alpha`` times closer to its destination.
    Each row also stores the ``beam_width`` at which its shard reached the target ``recall``, and the measured
    recall. If ``shard_rows`` is not set, shards are sized to ``SHARD_BYTES``, or smaller to avoid idle cores.

    Rows with a null id are dropped, as are vectors that are null, zero or contain a null or non-finite
    component. Duplicate ids keep their lexicographically smallest vector. Vectors of different dimensions
    are never compared. Extra columns are ignored.
    """
    n_rows, n_shards = _count_rows_and_partitions(vectors, shard_rows)
    if shard_rows is None:
        n_shards = max(
            n_shards,
            min(
                vectors.sparkSession.sparkContext.defaultParallelism,
                n_rows // _MIN_SHARD_ROWS,
            ),
        )
    # Shards are random samples, so each holds a roughly equal fraction of a query's neighbours.
    k_per_shard = _PROBED_NEIGHBOURS // n_shards + 2

    def index_shard(shard: pa.Table) -> pa.Table:
        # Merge duplicate vectors into one node; as separate nodes, pruning would make them unreachable.
        embeddings, nodes, counts = _deduplicate_vectors(_to_embedding_matrix(shard))
        ids = shard["vec_id"].to_numpy()
        points = _scale_by_max_norm(embeddings)
        unit_vectors = _l2_normalize(embeddings)
        edges, entries = _build_graph(unit_vectors, degree, beam_width, alpha)
        entries = np.union1d(
            entries, np.linalg.norm(points, axis=1).argsort()[-_LONGEST_ENTRY_POINTS:]
        )
        width, measured_recall = _tune_beam_width(
            points, unit_vectors, edges, entries, k_per_shard, recall
        )
        offsets = np.arange(len(embeddings) + 1)
        return pa.table(
            {
                "shard": shard["shard"][: len(embeddings)],
                "dimensions": shard["dimensions"][: len(embeddings)],
                "node": offsets[:-1].astype(np.int32),
                "vec_ids": pa.ListArray.from_arrays(
                    np.append(0, counts.cumsum()), ids[np.lexsort((ids, nodes))]
                ),
                "embedding": pa.ListArray.from_arrays(
                    offsets * embeddings.shape[1], embeddings.ravel()
                ),
                "neighbours": pa.ListArray.from_arrays(offsets * degree, edges.ravel()),
                "is_entry": np.isin(offsets[:-1], entries),
                "beam_width": np.full(len(embeddings), width, np.int32),
                "recall": np.full(len(embeddings), measured_recall),
            }
        )

    return (
        _usable(vectors)
        .withColumn("shard", pmod(xxhash64("vec_id"), lit(n_shards)).cast("int"))
        .repartitionById(min(n_shards, MAX_TASKS), "shard")
        .groupBy("shard", "dimensions")
        .applyInArrow(index_shard, _INDEX_SCHEMA)
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    beam_width: int | None = None,
    block_rows: int | None = None,
) -> DataFrame:
    """Find the approximate top ``k`` indexed rows by inner product for each query, excluding the query's own id.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact double-precision ``score``.
    Ties are broken by lowest id. ``queries`` is filtered and deduplicated as in :func:`build_index`, and a query
    with no candidates produces no rows. If ``beam_width`` is not set, each shard uses its tuned width, scaled up
    proportionally for a larger ``k``. A worker holds one shard and one query block of about ``block_rows``
    rows (``SHARD_BYTES`` by default). ``index`` is read twice, so it should be materialized.
    """
    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    _, n_blocks = _count_rows_and_partitions(queries, block_rows)

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not shard.num_rows or not block.num_rows:
            return _RESULT_SCHEMA.empty_table()
        shard = shard.sort_by("node")
        block = block.sort_by("vec_id")
        embeddings = _to_embedding_matrix(shard)
        graph = _SearchGraph(
            _scale_by_max_norm(embeddings),
            pc.list_flatten(shard["neighbours"])
            .to_numpy()
            .reshape(len(embeddings), -1),
        )
        entries = np.flatnonzero(shard["is_entry"].to_numpy())
        tuned_width = math.ceil(
            shard["beam_width"][0].as_py() * max(1, k / _PROBED_NEIGHBOURS)
        )
        # Among duplicate vectors only the lowest ids can make the top k. Keep one extra in case it is the query's id.
        ids_by_node = pc.list_slice(shard["vec_ids"].combine_chunks(), 0, k + 1)
        tolerance = (embeddings.shape[1] + 2) * np.finfo(np.float32).eps

        results = []
        width = max(beam_width or tuned_width, k + 1)
        for batch_slice in _batch_slices(block.num_rows, width + len(entries)):
            batch = block[batch_slice]
            targets, query_ids = _to_embedding_matrix(batch), batch["vec_id"].to_numpy()
            beams, approx_scores, _ = graph.search(
                entries, _l2_normalize(targets), width
            )
            # Rescore exactly only the nodes that the single-precision scores cannot rule out.
            rows, cols = np.nonzero(
                np.isfinite(approx_scores)
                & (approx_scores >= approx_scores[:, k, None] - tolerance)
            )
            nodes = beams[rows, cols]
            # Sum in a fixed order so that duplicate vectors in different shards get identical scores.
            node_scores = sum(
                embeddings[nodes, dim] * targets[rows, dim]
                for dim in range(targets.shape[1])
            )

            candidate_ids = ids_by_node.take(nodes)
            parent_indices = pc.list_parent_indices(candidate_ids).to_numpy()
            rows, ids, scores = (
                rows[parent_indices],
                candidate_ids.flatten().to_numpy(),
                node_scores[parent_indices],
            )
            order = np.lexsort((ids, -scores, rows))
            order = order[ids[order] != query_ids[rows[order]]]
            top_k = order[_positions_in_runs(rows[order]) < k]
            results.append(
                pa.table(
                    [query_ids[rows[top_k]], ids[top_k], scores[top_k]],
                    schema=_RESULT_SCHEMA,
                )
            )
        return pa.concat_tables(results)

    n_tasks = min(n_shards * n_blocks, MAX_TASKS)
    task = ((F.col("block").cast("long") * n_shards + F.col("shard")) % n_tasks).cast(
        "int"
    )
    shards = (
        index.withColumn("block", explode(sequence(lit(0), lit(n_blocks - 1))))
        .withColumn("task", task)
        .repartitionById(n_tasks, "task")
    )
    blocks = (
        _usable(queries)
        .withColumn("block", pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int"))
        .withColumn("shard", explode(sequence(lit(0), lit(n_shards - 1))))
        .withColumn("task", task)
        .repartitionById(n_tasks, "task")
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        shards.groupBy("task", "block", "shard", "dimensions")
        .cogroup(blocks.groupBy("task", "block", "shard", "dimensions"))
        .applyInArrow(search_shard, "query_id long, vec_id long, score double")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(F.col("rank") <= k)
    )


def _usable(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.select(F.col("vec_id").cast("long"), "embedding")
    # With no match, array_contains returns null if any component is null, so those vectors are dropped too.
    has_only_numbers = ~array_contains("vector", math.nan)
    max_abs = greatest(-array_min("vector"), array_max("vector"))
    return (
        with_computed_column(
            typed_vectors, "vector", F.col("embedding").cast("array<double>")
        )
        .filter(
            F.col("vec_id").isNotNull()
            & has_only_numbers
            & ~max_abs.isin(0.0, math.inf)
        )
        .groupBy("vec_id")
        .agg(F.min("vector").alias("embedding"))
        .withColumn("dimensions", size("embedding"))
    )


def _count_rows_and_partitions(
    vectors: DataFrame, partition_rows: int | None
) -> tuple[int, int]:
    """Return the row and partition counts, at ``partition_rows`` rows (or ``SHARD_BYTES``) per partition."""
    row_bytes = 8 * size("embedding").cast("long") + _NODE_OVERHEAD_BYTES
    n_rows, n_bytes = vectors.agg(count("*"), F.sum(row_bytes)).first()
    return n_rows, max(
        1,
        math.ceil(
            n_rows / partition_rows if partition_rows else (n_bytes or 0) / SHARD_BYTES
        ),
    )


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return pc.list_flatten(table["embedding"]).to_numpy().reshape(table.num_rows, -1)


def _deduplicate_vectors(
    vectors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct vectors, each input row's index into them, and their occurrence counts."""
    # Rows are compared as bytes, so add zero to normalize -0.0 to 0.0.
    vectors = vectors + 0.0
    as_bytes = vectors.view(f"V{vectors[0].nbytes}").ravel()
    _, first_indices, inverse, counts = np.unique(
        as_bytes, return_index=True, return_inverse=True, return_counts=True
    )
    return vectors[first_indices], inverse, counts


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize each vector to unit length, scaling by its largest component first to avoid overflow or underflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _scale_by_max_norm(vectors: np.ndarray) -> np.ndarray:
    """Scale all vectors by the same factor so that the largest norm is 1."""
    vectors = vectors / np.abs(vectors).max()
    return vectors / np.linalg.norm(vectors, axis=1).max()


def _positions_in_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return each sorted value's 0-based position within its run of equal values."""
    indices = np.arange(len(sorted_values))
    return indices - np.maximum.accumulate(
        indices * (np.diff(sorted_values, prepend=0) != 0)
    )


def _batch_slices(n_searches: int, slots_per_search: int) -> list[slice]:
    """Return slices that split the searches into batches. Wider beams get smaller batches."""
    batch_size = max(1, min(_BATCH_SIZE, _SLOTS_PER_BATCH // slots_per_search))
    return [
        slice(start, start + batch_size) for start in range(0, n_searches, batch_size)
    ]


def _to_sortable_bits(bits: np.ndarray) -> np.ndarray:
    """Convert float bit patterns to integers with the same sort order. The conversion is its own inverse."""
    return bits ^ ((bits >> 31) & 0x7FFFFFFF)


class _SearchGraph:
    """A graph supporting beam search for up to ``_BATCH_SIZE`` targets at once. Edges may change between searches.

    Node lists are padded with the sentinel ``no_node``, which is one past the last node index.
    """

    def __init__(self, points: np.ndarray, edges: np.ndarray):
        self.points = points.astype(np.float32, copy=False)
        self.edges = edges
        self.no_node = len(points)
        # Each search resets only the visited flags it set, so its cost does not depend on the shard size.
        self._seen = np.zeros((_BATCH_SIZE, len(points) + 1), bool)

    def scores(self, nodes: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Compute the inner products of each target with its row of nodes. Scores for padding are meaningless."""
        scores = np.empty((*nodes.shape, 1), np.float32)
        chunk_size = max(1, _CACHED_FLOATS // max(1, nodes.shape[1] * targets.shape[1]))
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(nodes), chunk_size)
        ):
            np.matmul(
                self.points.take(nodes[chunk], axis=0, mode="clip"),
                targets[chunk, :, None],
                out=scores[chunk],
            )
        return scores[:, :, 0]

    def search(
        self,
        entries: np.ndarray,
        targets: np.ndarray,
        width: int,
        hidden: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each target's top ``width`` visited nodes (best first), their scores, and the expanded nodes.

        Each step expands the best unexpanded nodes in the beam, until none remain.
        ``hidden`` gives one node per target to exclude from that target's search.
        """
        visited = self._seen.ravel()
        visited_indices = []
        expanded = []
        active = np.arange(len(targets))
        nodes_per_step = math.ceil(width / _STEPS_PER_BEAM)
        offsets = active[:, None] * self._seen.shape[1]
        if hidden is not None:
            visited_indices.append(offsets + hidden[:, None])
            visited[visited_indices[-1]] = True
        beams = np.full((len(targets), width), _EMPTY_SLOT)
        frontier = np.tile(entries.astype(np.int32), (len(targets), 1))
        while len(active):
            frontier = self._packed(
                np.maximum(
                    frontier,
                    visited.take(offsets[active] + frontier) * np.int32(self.no_node),
                )
            )
            visited_indices.append(offsets[active] + frontier)
            visited[visited_indices[-1]] = True
            beam = np.hstack([beams[active], self._places(frontier, targets[active])])
            beam.sort(axis=1)
            beam = beam[:, :width]

            rows, cols = np.nonzero((beam & 1) == 0)
            n_unexpanded = np.bincount(rows, minlength=len(active))
            ranks = np.arange(len(rows)) - (n_unexpanded.cumsum() - n_unexpanded)[rows]
            rows, cols, ranks = (
                values[ranks < nodes_per_step] for values in (rows, cols, ranks)
            )
            expanded.append(
                np.full((len(targets), nodes_per_step), self.no_node, np.int32)
            )
            expanded[-1][active[rows], ranks] = self._nodes(beam[rows, cols])
            beam[rows, cols] |= 1
            beams[active] = beam

            active = active[n_unexpanded > 0]
            nodes = expanded[-1][active, : n_unexpanded.max()]
            nodes = np.where(nodes == self.no_node, nodes[:, :1], nodes)
            frontier = self.edges[nodes].reshape(
                len(active), nodes.shape[1] * self.edges.shape[1]
            )
        for indices in visited_indices:
            visited[indices] = False
        scores = np.where(
            beams == _EMPTY_SLOT,
            -np.inf,
            _to_sortable_bits(~(beams >> 32).astype(np.int32)).view(np.float32),
        )
        return self._nodes(beams), scores, self._packed(np.hstack(expanded))

    def _packed(self, nodes: np.ndarray) -> np.ndarray:
        """Sort each row in ascending order and drop the trailing columns that contain only padding."""
        nodes = np.sort(nodes, axis=1)
        return nodes[:, : np.searchsorted(nodes.min(axis=0), self.no_node)]

    def _places(self, nodes: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Encode sorted rows of nodes as beam slots. Padding and duplicates become empty slots."""
        sort_keys = ~_to_sortable_bits(self.scores(nodes, targets).view(np.int32))
        slots = sort_keys.astype(np.int64) << 32
        slots |= nodes << 1
        is_empty = nodes == self.no_node
        is_empty[:, 1:] |= nodes[:, 1:] == nodes[:, :-1]
        slots[is_empty] = _EMPTY_SLOT
        return slots

    def _nodes(self, slots: np.ndarray) -> np.ndarray:
        return np.minimum((slots & 0xFFFFFFFF) >> 1, self.no_node)


def _build_graph(
    points: np.ndarray, degree: int, beam_width: int, alpha: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the adjacency lists, padded with self-loops, and entry points from which every node is reachable."""
    order = np.random.default_rng(0).permutation(len(points))
    # A node may exceed ``degree`` by 50% before it is pruned, and one batch can add ``degree`` more edges.
    prune_threshold = degree + degree // 2
    edges = np.arange(len(points), dtype=np.int32)[:, None].repeat(
        prune_threshold + degree, axis=1
    )
    n_edges = np.zeros(len(points), np.int64)
    graph = _SearchGraph(points, edges[:, :prune_threshold])

    def prune(nodes: np.ndarray, candidates: np.ndarray, max_degree: int) -> None:
        edges[nodes] = nodes[:, None]
        edges[nodes, :max_degree] = selected = _robust_prune(
            points, nodes, candidates, max_degree, alpha
        )
        n_edges[nodes] = (selected != nodes[:, None]).sum(axis=1)

    def enforce_degree_limit(nodes: np.ndarray) -> None:
        nodes = nodes[np.argsort(n_edges[nodes], kind="stable")]
        for batch in (
            nodes[start : start + _BATCH_SIZE]
            for start in range(0, len(nodes), _BATCH_SIZE)
        ):
            prune(batch, edges[batch, : n_edges[batch].max()], degree)

    # Start with small batches and double their size, since points in the same batch cannot find each other.
    n_inserted = 1
    while n_inserted < len(points):
        new_nodes = order[n_inserted : n_inserted + min(n_inserted, _BATCH_SIZE)]
        _, _, expanded = graph.search(
            order[: min(n_inserted, _ENTRY_POINTS)], points[new_nodes], beam_width
        )
        # Reserve half of each new node's degree for reverse edges from later insertions.
        prune(
            new_nodes,
            np.where(expanded == graph.no_node, new_nodes[:, None], expanded),
            math.ceil(degree / 2),
        )
        n_inserted += len(new_nodes)

        # Add reverse edges from each selected neighbour to the new nodes, nearest first.
        src = new_nodes.repeat(degree)
        dst = edges[new_nodes, :degree].ravel()
        edge_order = np.lexsort(
            (-graph.scores(edges[new_nodes, :degree], points[new_nodes]).ravel(), dst)
        )
        edge_order = edge_order[src[edge_order] != dst[edge_order]]
        edge_order = edge_order[_positions_in_runs(dst[edge_order]) < degree]
        src, dst = src[edge_order], dst[edge_order]
        slots = n_edges[dst] + _positions_in_runs(dst)
        edges[dst, slots] = src
        np.add.at(n_edges, dst, 1)
        enforce_degree_limit(np.unique(dst[slots >= prune_threshold]))
    enforce_degree_limit(np.flatnonzero(n_edges > degree))

    # Pruning can leave nodes unreachable, so add those as entry points.
    reachable = np.zeros(len(points), bool)
    frontier = order[:_ENTRY_POINTS]
    while len(frontier):
        reachable[frontier] = True
        dst = np.unique(edges[frontier, :degree])
        frontier = dst[~reachable[dst]]
    return edges[:, :degree].copy(), np.append(
        order[:_ENTRY_POINTS], np.flatnonzero(~reachable)
    )


def _robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` candidates per node, nearest first, skipping those occluded by a selected neighbour.

    The first pass selects candidates that are closer to the node than to any selected neighbour, which preserves
    long-range edges in dense clusters. The second fills the remaining slots, relaxing that test by a factor of
    ``alpha``. Each node's candidates must be distinct. Both they and the result are padded with the node's index.
    """
    n_candidates = candidates.shape[1]
    eps = np.float32(5e-7)
    # For unit vectors, 1 - inner product is half the squared Euclidean distance.
    distances = np.maximum(
        1 - (points.take(candidates, axis=0) @ points[nodes, :, None])[:, :, 0], eps
    )
    order = distances.argsort(axis=1)
    candidates, distances = (
        np.take_along_axis(values, order, axis=1) for values in (candidates, distances)
    )

    # In each of the two passes, candidate i occludes candidate j if their inner product reaches j's threshold.
    radii = np.stack([distances, distances / np.float32(alpha**2)])
    thresholds = np.where(radii >= eps, 1 - radii, np.inf)[:, :, None]
    occlusion = np.empty((2, len(nodes), n_candidates, n_candidates), bool)
    chunk_size = max(
        1, _CACHED_FLOATS // (n_candidates * (n_candidates + 2 * points.shape[1]))
    )
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(nodes), chunk_size)
    ):
        vectors = points.take(candidates[chunk], axis=0)
        np.greater_equal(
            vectors @ vectors.transpose(0, 2, 1).copy(),
            thresholds[:, chunk],
            out=occlusion[:, chunk],
        )

    is_padding = candidates == nodes[:, None]
    selected_by_pass = np.zeros((2, *candidates.shape), bool)
    for occludes, is_selected in zip(occlusion, selected_by_pass):
        is_excluded = (
            is_padding
            | selected_by_pass[0]
            | (occludes & selected_by_pass[0][:, :, None]).any(axis=1)
        )
        for col in range(n_candidates):
            rows = np.flatnonzero(~is_excluded[:, col])
            is_selected[rows, col] = True
            is_excluded[rows] |= occludes[rows, col]

    rows, cols = np.nonzero(np.hstack(selected_by_pass))
    slots = _positions_in_runs(rows)
    rows, cols, slots = (
        values[slots < degree] for values in (rows, cols % n_candidates, slots)
    )
    selected = nodes[:, None].repeat(degree, axis=1)
    selected[rows, slots] = candidates[rows, cols]
    return selected


def _tune_beam_width(
    points: np.ndarray,
    unit_vectors: np.ndarray,
    edges: np.ndarray,
    entries: np.ndarray,
    k: int,
    recall: float,
) -> tuple[int, float]:
    """Return a beam width that reaches the target recall@k on a sample of the points, and the measured recall.

    Each probe is excluded from its own search, since its edges would leak the ground truth. This removes a node
    exactly where the search converges, so the estimate is conservative. A beam holding every node is a full scan,
    so data that the graph indexes poorly slows the search down rather than lowering recall.
    """
    width = 2 * _PROBED_NEIGHBOURS
    if len(points) <= width:
        return len(points), 1.0
    probes = np.random.default_rng(1).permutation(len(points))[:_BATCH_SIZE]
    # Points that tie with a true neighbour also count as true neighbours.
    true_neighbours = []
    for batch in np.array_split(probes, 16):
        for probe, scores in zip(batch, unit_vectors[batch] @ points.T):
            scores[probe] = -np.inf
            true_neighbours.append(
                np.append(scores >= np.partition(scores, -k)[-k], False)
            )
    ground_truth = np.array(true_neighbours)
    graph = _SearchGraph(points, edges)
    recalls = np.zeros(len(probes))
    while width < len(points):
        # Probes that already have full recall do not need a wider beam.
        pending = np.flatnonzero(recalls < 1)
        for rows in (
            pending[batch]
            for batch in _batch_slices(len(pending), width + len(entries))
        ):
            beams, _, _ = graph.search(
                entries, unit_vectors[probes[rows]], width, hidden=probes[rows]
            )
            recalls[rows] = (
                np.minimum(ground_truth[rows[:, None], beams].sum(axis=1), k) / k
            )
        if recalls.mean() >= recall:
            return width, recalls.mean()
        width += width // 3
    return len(points), 1.0


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 approximate nearest neighbours by inner product for every twentieth embedding."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    index = materialize(build_index(embeddings))
    return search_index(index, embeddings.filter(F.col("vec_id") % 20 == 0), k=20)
