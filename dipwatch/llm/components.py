"""Connected components using per-partition union-find, with trees merged recursively across partitions."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dipwatch.llm.batches import random_bits
from dipwatch.operators.skew import skew_aware_join
from dipwatch.sources.scratch import materialize, scratch_scope

LINKS_PER_TASK = 1_000_000


def union_find(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in the component of each node from 0 to ``size - 1``.

    Each iteration attaches the larger root of every edge to the smaller one, then applies full path compression.
    """
    parents = np.arange(size)
    while (unmerged := np.flatnonzero(left != right)).size:
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        left, right = parents[left], parents[right]
    return parents


def _partition_roots(edges: DataFrame, depth: int) -> DataFrame:
    """Return each partition's nodes with their partition-local ``root``."""

    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = [
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]
        if pairs:
            nodes, endpoints = np.unique(
                np.concatenate(pairs, axis=1), return_inverse=True
            )
            # Random roots contract any graph by a constant factor per level; min-id roots converge slowly on paths.
            order = np.argsort(random_bits(nodes.view(np.uint64), depth))
            left, right = np.argsort(order)[endpoints].reshape(2, -1)
            nodes = nodes[order]
            yield pa.record_batch(
                {"node": nodes, "root": nodes[union_find(len(nodes), left, right)]}
            )

    return edges.mapInArrow(find_local_roots, "node long, root long")


def _find_roots(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Return every node in ``edges`` with a ``root`` that uniquely identifies its component."""
    num_tasks = -(-edges.count() // LINKS_PER_TASK)
    if num_tasks <= 1:
        return materialize(_partition_roots(edges.coalesce(1), depth), "trees")
    # Range partitioning colocates a node's edges, but can still split those of a high-degree node.
    trees = materialize(
        _partition_roots(edges.repartitionByRange(num_tasks, *edges.columns), depth),
        "trees",
    )
    min_roots = materialize(
        trees.groupBy("node").agg(F.min("root").alias("chosen")), "chosen-roots"
    )
    root_edges = (
        trees.join(min_roots, "node")
        .filter(F.col("root") != F.col("chosen"))
        .select("chosen", "root")
        .distinct()
    )
    merged = _find_roots(
        materialize(root_edges, "bridges"), depth + 1
    ).withColumnRenamed("node", "chosen")
    roots = skew_aware_join(min_roots, merged, "chosen", "left").select(
        "node", F.coalesce("root", "chosen").alias("root")
    )
    return materialize(roots, "roots")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node id reachable from it.

    ``edges`` must be a materialized table of two non-null long columns. No task holds more than about
    ``LINKS_PER_TASK`` edges, regardless of the graph's structure.
    """
    with scratch_scope():
        roots = _find_roots(edges)
        min_nodes = materialize(
            roots.groupBy("root").agg(F.min("node").alias("component")), "least-nodes"
        )
        return materialize(
            skew_aware_join(roots, min_nodes, "root").drop("root"),
            "components",
            outlast=True,
        )
