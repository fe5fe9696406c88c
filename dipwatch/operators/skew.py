"""Joins and aggregations for data with skewed keys.

Spark splits a skewed join automatically only if both sides come directly from a shuffle, which is not true of a
lookup table just aggregated by the join key. ``hot_keys``, ``prefilter_by_keys`` and ``is_broadcastable`` trigger
a small job on their first argument, which should therefore be materialized or cached.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from dipwatch.sources.scratch import materialize

# Minimum row count of a hot key, and the number of salts its rows are distributed over.
HOT_ROWS = 50_000
_NUM_SALTS = 1024

# Broadcast limits: the number of 8-byte key hashes, and the table size in bytes.
BROADCAST_KEYS = 1_000_000
BROADCAST_BYTES = 32 << 20

# Target row count for a task that holds whole rows in memory.
ROWS_PER_TASK = 200_000


def hot_keys(rows: DataFrame, key: str) -> DataFrame | None:
    """Return the non-null keys that have at least ``HOT_ROWS`` rows, or None if there are none."""
    grouped = rows.filter(F.col(key).isNotNull()).groupBy(key)
    hot = grouped.agg((F.count("*") >= HOT_ROWS).alias("is_hot")).filter("is_hot")
    return None if hot.isEmpty() else broadcast_if_small(materialize(hot, "hot-keys"))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    hot: DataFrame | None,
    how: str = "left",
) -> DataFrame:
    """Join distinct rows to a lookup table with few rows per key, salting the ``hot`` keys across many tasks.

    Only the lookup rows of hot keys are replicated, so without skew this is a plain join. In a full join,
    unmatched replicas are kept like any other unmatched lookup row.
    """
    if hot is None:
        return rows.join(lookup, key, how)

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot, key, "left").withColumn("salt", salt).drop("is_hot")

    num_salts = F.when(F.col("is_hot"), _NUM_SALTS).otherwise(1)
    salted_rows = with_salt(rows, F.pmod(F.hash(*rows.columns), num_salts))
    replicated_lookup = with_salt(
        lookup, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_rows.join(replicated_lookup, [key, "salt"], how).drop("salt")


def aggregate_by_key(
    rows: DataFrame, key: str, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``aggregate``, which must handle each non-null key independently, to partitions of bounded size.

    Aggregating in the scan stage would hold a whole decompressed input split in memory, so rows are repartitioned
    first: by key, or round-robin for hot keys, whose partial aggregates Spark then merges.
    """
    num_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        -(-rows.count() // ROWS_PER_TASK),
    )
    hot = hot_keys(rows, key)
    if hot is None:
        return aggregate(rows.repartition(num_partitions, key))
    regular_rows = rows.join(hot, key, "left_anti")
    skewed_rows = rows.join(hot, key, "left_semi")
    return aggregate(regular_rows.repartition(num_partitions, key)).unionByName(
        aggregate(skewed_rows.repartition(num_partitions))
    )


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a table is small enough to broadcast. Non-numeric columns are sized by their JSON length."""
    non_numeric_cols = [
        field.name
        for field in table.schema
        if not isinstance(field.dataType, NumericType)
    ]
    row_bytes = 8 * (len(table.columns) + 3) + (
        F.octet_length(F.to_json(F.struct(*non_numeric_cols)))
        if non_numeric_cols
        else F.lit(0)
    )
    return (table.select(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to the table if it passes ``is_broadcastable``."""
    return F.broadcast(table) if is_broadcastable(table) else table


def skew_aware_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join rows to a materialized lookup table, broadcasting it if small and otherwise salting the hot keys."""
    if is_broadcastable(lookup):
        return rows.join(F.broadcast(lookup), key, how)
    return salted_join(rows, lookup, key, hot_keys(rows, key), how)


def prefilter_by_keys(
    keys_df: DataFrame, key: str, *tables: DataFrame
) -> list[DataFrame]:
    """Prefilter the tables by the keys in ``keys_df``, so that a small batch doesn't shuffle the full history.

    If ``keys_df`` is small enough its key hashes are broadcast, so false positives are possible. Otherwise the
    tables are returned unfiltered: a shuffled semi-join would cost as much as it saves, and would send all of a
    hot key's rows to one task.
    """
    if keys_df.count() > BROADCAST_KEYS:
        return list(tables)
    key_hashes = F.broadcast(keys_df.select(F.xxhash64(key).alias("wanted_hash")))
    return [
        table.join(key_hashes, F.xxhash64(key) == F.col("wanted_hash"), "left_semi")
        for table in tables
    ]
