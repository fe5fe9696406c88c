"""Exact order statistics of groups too large to sort in one task."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dipwatch.functions.numbers import floor_div
from dipwatch.sources.scratch import materialize

# Maximum number of buckets pushed down as a scan filter to enable file skipping.
_MAX_PUSHDOWN_BUCKETS = 128


def _weighted_count(df: DataFrame) -> Column:
    return (F.sum("weight") if "weight" in df.columns else F.count("*")).alias("held")


def build_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, bucket_width: int
) -> DataFrame:
    """Count rows per group and value ``bucket`` as ``held``. Rows may have a ``weight``, which can be negative."""
    return df.groupBy(
        *keys, floor_div(F.col(value_col), bucket_width).alias("bucket")
    ).agg(_weighted_count(df))


def get_values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    bucket_width: int,
    with_ranks: Callable[[DataFrame], DataFrame],
    histogram: DataFrame | None = None,
) -> DataFrame:
    """Return the integer ``value_col`` at the requested 1-based ranks of each group, in ascending order of value.

    ``with_ranks`` receives rows with the keys and the group's ``size``, and returns each once per requested
    ``rank``. The result has one row per group and requested rank, with the columns that ``with_ranks`` added;
    the value is null if the rank exceeds the group size. Keys and values must not be null.

    The full input is never shuffled. A histogram from ``build_histogram``, optionally precomputed by the caller,
    locates the bucket of each rank. Only those buckets are then read, and their distinct values sorted.
    """
    group_window = Window.partitionBy(*keys)
    cumulative_histogram = (
        build_histogram(df, keys, value_col, bucket_width)
        if histogram is None
        else histogram
    ).withColumns(
        {
            "size": F.sum("held").over(group_window),
            "before": F.sum("held").over(group_window.orderBy("bucket"))
            - F.col("held"),
        }
    )
    # Materialize the targets so that Spark knows their size and can broadcast them.
    targets = materialize(
        with_ranks(cumulative_histogram)
        .withColumn("place", F.least("rank", "size") - F.col("before"))
        .filter(F.col("place").between(1, F.col("held")))
        .drop("before", "held"),
        "ranks",
    )
    rank_exists = F.col("rank") <= F.col("size")
    buckets = [
        bucket
        for (bucket,) in targets.filter(rank_exists)
        .select("bucket")
        .distinct()
        .take(_MAX_PUSHDOWN_BUCKETS + 1)
    ]
    if len(buckets) <= _MAX_PUSHDOWN_BUCKETS:
        range_filters = (
            F.col(value_col).between(
                bucket * bucket_width, (bucket + 1) * bucket_width - 1
            )
            for bucket in buckets
        )
        df = df.filter(reduce(or_, range_filters, F.lit(False)))
    cumulative_count = F.sum("held").over(
        Window.partitionBy(*targets.columns).orderBy(value_col)
    )
    return (
        df.withColumn("bucket", floor_div(F.col(value_col), bucket_width))
        .join(targets.filter(rank_exists), [*keys, "bucket"])
        .groupBy(*targets.columns, value_col)
        .agg(_weighted_count(df))
        .withColumn("reached", cumulative_count)
        .filter(
            F.col("place").between(
                F.col("reached") - F.col("held") + 1, F.col("reached")
            )
        )
        .unionByName(targets.filter(~rank_exists), allowMissingColumns=True)
        .drop("bucket", "place", "held", "reached")
    )
