"""Connected components and shortest paths over edge tables.

Both algorithms alternate between joins, which guarantee progress however the edges are partitioned, and a step
that solves each partition's subgraph locally. Long chains therefore converge in few iterations.
Each iteration is materialized to shared storage to truncate lineage.
"""

import heapq
import sys
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    to_json,
    when,
)

from venuelake.operators.relational import lookup_join
from venuelake.sources.workspace import materialize, release

# Pickle this module's helpers by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Limit on the number of edges that a task buffers in memory.
_EDGES_IN_MEMORY = 1_000_000


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Return ``(id, root)`` for every non-root node, where ``root`` is the minimum id in its connected component.

    ``edges_df`` has two bigint columns. The iterations follow Liu and Tarjan, "Simple Concurrent Labeling
    Algorithms for Connected Components" (2019). Edges are partitioned by both endpoints to avoid skew from hubs.
    """
    forest_df = _contract_edges(edges_df)
    while not _is_flat(forest_df):
        previous_df = forest_df
        forest_df = _contract_edges(_shortcut_edges(forest_df))
        release(previous_df)
    return forest_df


def _contract_edges(edges_df: DataFrame) -> DataFrame:
    oriented_df = edges_df.select(
        greatest(*edges_df.columns).alias("id"), least(*edges_df.columns).alias("root")
    )
    return materialize(
        oriented_df.filter(col("id") > col("root"))
        .distinct()
        .mapInArrow(_contract_partition, "id bigint, root bigint")
    )


def _shortcut_edges(forest_df: DataFrame) -> DataFrame:
    """Repoint each node from its parent (lowest neighbour) to its grandparent; rewire other edges to link parents."""
    parents_df = forest_df.groupBy("id").agg(F.min("root").alias("parent"))
    grandparents_df = parents_df.select(
        col("id").alias("root"), col("parent").alias("grandparent")
    )
    joined_df = lookup_join(
        lookup_join(forest_df, parents_df, "id"), grandparents_df, "root"
    )
    source = when(col("root") == col("parent"), col("id")).otherwise(col("parent"))
    return joined_df.select(
        source.alias("one"), coalesce("grandparent", "root").alias("other")
    )


def _is_flat(forest_df: DataFrame) -> bool:
    """Return whether every non-root node points to a single root and no root has a parent."""
    endpoints_df = forest_df.select(
        posexplode(array("root", "id")).alias("upward", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.sum("upward").alias("upward"), count("*").alias("edges")
    )
    return degrees_df.filter((col("upward") > 0) & (col("edges") > 1)).isEmpty()


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each chunk of edges with star graphs that have the same connected components."""
    for edges in _chunk_batches(batches):
        endpoints = np.concatenate([edges["id"].to_numpy(), edges["root"].to_numpy()])
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        left, right = np.split(node_indices, 2)
        root = np.arange(len(nodes))
        while (left != right).any():
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root[root] != root).any():
                root = root[root]
            left, right = root[left], root[right]
        has_parent = root != np.arange(len(nodes))
        yield pa.record_batch(
            {"id": nodes[has_parent], "root": nodes[root[has_parent]]}
        )


def compute_hop_counts(start_nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return ``(node, depth)`` for every reachable node, where ``depth`` is the minimum hop count from any start node.

    ``edges_df`` has ``source``, ``target`` and ``neighbourhood`` columns. A neighbourhood is a bounded-size group
    of edges traversed in a single iteration; the grouping affects performance but not the result.
    """
    edges_df = materialize(edges_df)
    depths_df = checkpoint_df = materialize(
        start_nodes_df.distinct().withColumn("depth", lit(0))
    )
    while True:
        joined_df = lookup_join(
            edges_df, depths_df.withColumnRenamed("node", "source"), "source"
        )
        partitioned_df = (
            joined_df.repartition("neighbourhood")
            .sortWithinPartitions("neighbourhood")
            .select(
                to_json(array("source")).alias("from"),
                to_json(array("target")).alias("to"),
                "target",
                "depth",
            )
        )
        relaxed_df = partitioned_df.mapInArrow(
            _relax_edges,
            f"node {edges_df.schema['target'].dataType.simpleString()}, depth int",
        )
        candidates_df = relaxed_df.unionByName(
            depths_df.withColumn("before", col("depth")), allowMissingColumns=True
        )
        shortest_df = candidates_df.groupBy("node").agg(
            F.min("depth").alias("depth"), F.min("before").alias("before")
        )
        previous_df = checkpoint_df
        checkpoint_df = materialize(shortest_df)
        release(previous_df)
        depths_df = checkpoint_df.drop("before")
        if checkpoint_df.filter(~col("depth").eqNullSafe(col("before"))).isEmpty():
            release(edges_df)
            return depths_df


def _relax_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the minimum depth of each reachable target per chunk of edges, starting from sources of known depth."""
    for edges in _chunk_batches(batches):
        sources, targets, depths = (
            edges[name].to_pylist() for name in ("from", "to", "depth")
        )
        outgoing_edges = defaultdict(list)
        for edge_index, source in enumerate(sources):
            outgoing_edges[source].append(edge_index)
        queue = sorted(
            {
                (depth, source)
                for source, depth in zip(sources, depths)
                if depth is not None
            }
        )
        visited = {}
        while queue:
            depth, node = heapq.heappop(queue)
            for edge_index in outgoing_edges.pop(node, ()):
                if targets[edge_index] not in visited:
                    visited[targets[edge_index]] = (edge_index, depth + 1)
                    heapq.heappush(queue, (depth + 1, targets[edge_index]))
        if visited:
            edge_indices, target_depths = zip(*visited.values())
            nodes = edges["target"].take(list(edge_indices))
            yield from pa.table(
                {"node": nodes, "depth": pa.array(target_depths, pa.int32())}
            ).to_batches()


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= _EDGES_IN_MEMORY:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)
