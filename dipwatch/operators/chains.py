"""Resolve parent links to root nodes, handling cycles and chains of any length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dipwatch.operators.skew import hot_keys, salted_join
from dipwatch.sources.outputs import read_back, overwrite_table
from dipwatch.sources.scratch import create_scratch_path, create_scratch_dir

# At or below this size the table is broadcast, so one iteration can make several jumps at little extra cost.
BROADCAST_BYTES = 32 << 20
_BROADCAST_JUMPS = 7
_ROW_OVERHEAD_BYTES = 64

_SEGMENT_COLUMNS = ("parent", "root", "steps")


def trace_to_roots(nodes: DataFrame) -> DataFrame:
    """Return each wanted ``node`` with its ``root`` and distance in ``steps``; both are null if it leads to a cycle.

    ``nodes`` must be a materialized table with a unique ``node``, its ``parent`` and a ``wanted`` flag. A node is
    a root if its parent is null or missing from the table.

    Uses pointer jumping. Each row represents a segment of its chain: the farthest ancestor reached, the ``steps``
    to it, and that ancestor's ``parent``. A self-join on that parent merges two segments, so the number of
    iterations is logarithmic in the longest chain. A row is unresolved while it has a parent. Resolved rows are
    written to a separate output, and only rows that are wanted and unresolved, or referenced as a parent, are
    carried forward. Each iteration's scratch data is deleted once the next has been written.
    """
    spark = nodes.sparkSession
    is_unresolved = F.col("parent").isNotNull()
    row_bytes = (
        F.octet_length(F.concat_ws("", "node", "parent", "root")) + _ROW_OVERHEAD_BYTES
    )
    segments = nodes.selectExpr(
        "node", "wanted", "parent", "node AS root", "0L AS steps"
    )
    results_path = create_scratch_path(spark, "roots")
    scratch_dir = None
    prev_unresolved_count = None
    while True:
        unresolved_count, size = segments.agg(
            F.count_if(is_unresolved), F.sum(row_bytes)
        ).first()
        # Each iteration resolves at least the row nearest a root, so no progress means the rest all lead to cycles.
        is_last = unresolved_count in (0, prev_unresolved_count)
        finished = segments.filter(F.col("wanted") & (~is_unresolved | is_last))
        finished = finished.select(
            "node",
            *(
                F.when(~is_unresolved, F.col(name)).alias(name)
                for name in ("root", "steps")
            ),
        )
        finished.write.mode("append").parquet(results_path)
        prev_scratch_dir = scratch_dir
        prev_unresolved_count = unresolved_count
        if not is_last:
            scratch_dir = create_scratch_dir(spark, "chains")
            segments = overwrite_table(
                _extend_segments(segments, size), f"{scratch_dir.path}/rows"
            )
        if prev_scratch_dir:
            prev_scratch_dir.remove()
        if is_last:
            return read_back(finished, results_path)


def _extend_segments(segments: DataFrame, size: int) -> DataFrame:
    """Drop segments that are no longer needed and extend each unresolved one by one or more jumps."""
    referenced_nodes = (
        segments.select(F.col("parent").alias("node"))
        .distinct()
        .withColumn("pointed_at", F.lit(True))
    )
    active_segments = (
        segments.withColumn("wanted", F.col("wanted") & F.col("parent").isNotNull())
        .join(referenced_nodes, "node", "left")
        .filter(F.col("wanted") | F.col("pointed_at"))
    )
    next_segments = segments.select(
        F.col("node").alias("target"),
        *(F.col(name).alias(f"next_{name}") for name in _SEGMENT_COLUMNS),
    )
    if size > BROADCAST_BYTES:
        skewed_keys = hot_keys(
            segments.select(F.col("parent").alias("target")), "target"
        )
        return _merge_segments(
            salted_join(
                _with_target(active_segments), next_segments, "target", skewed_keys
            )
        )
    for _ in range(_BROADCAST_JUMPS):
        active_segments = _merge_segments(
            _with_target(active_segments).join(
                F.broadcast(next_segments), "target", "left"
            )
        )
    return active_segments


def _with_target(segments: DataFrame) -> DataFrame:
    # Resolved rows use their own id as the join key to avoid skew from null keys.
    return segments.withColumn("target", F.coalesce("parent", "node"))


def _merge_segments(segment_pairs: DataFrame) -> DataFrame:
    has_next = F.col("parent").isNotNull() & F.col("next_steps").isNotNull()
    return segment_pairs.select(
        "node",
        "wanted",
        F.when(has_next, F.col("next_parent")).alias("parent"),
        F.when(has_next, F.col("next_root")).otherwise(F.col("root")).alias("root"),
        (F.col("steps") + F.when(has_next, F.col("next_steps") + 1).otherwise(0)).alias(
            "steps"
        ),
    )
