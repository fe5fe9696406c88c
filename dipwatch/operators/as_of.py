"""An as-of join that handles key skew on both sides."""

from types import EllipsisType

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dipwatch.operators.skew import hot_keys
from dipwatch.sources.scratch import materialize

# Hot-key rows are split into this many ranges per shuffle partition to distribute them evenly.
_RANGES_PER_TASK = 8


def find_hot_join_keys(
    probes: DataFrame, entries: DataFrame, key: str
) -> DataFrame | None:
    """Return the ``hot_keys`` of both join sides combined."""
    return hot_keys(probes.select(key).union(entries.select(key)), key)


def join_as_of(
    probes: DataFrame,
    entries: DataFrame,
    *,
    key: str,
    probe_time: str,
    entry_time: str,
    entry: Column,
    forward: bool = False,
    hot: DataFrame | EllipsisType | None = ...,
) -> DataFrame:
    """Add ``entry`` to each probe row: the latest entry for its key at or before its time, or null if there is none.

    ``entry`` is a struct whose first field is the entry's time; the remaining fields break ties. With ``forward``,
    the earliest entry at or after the probe's time is used instead. Entries must have a non-null join key.

    An equi-join would pair every probe with every entry for a key, so both sides are unioned and scanned with a
    time-ordered window per key. Hot keys are range-partitioned into evenly sized ranges, even within one timestamp,
    and each range is seeded with the entry carried forward from the preceding ranges. Pass a precomputed
    ``find_hot_join_keys`` result as ``hot`` to reuse it.
    """
    nearest, direction = (F.min, -1) if forward else (F.max, 1)
    entry_rows = entries.select(
        key,
        (F.unix_micros(entry_time) * direction).alias("instant"),
        entry.alias("entry"),
    )
    probe_rows = probes.withColumns(
        {"instant": F.unix_micros(probe_time) * direction, "is_probe": F.lit(True)}
    )
    if hot is ...:
        hot = find_hot_join_keys(probes, entries, key)
    # Duplicate entries don't affect the result. Deduplicating is only worth a shuffle before range partitioning,
    # which can't separate identical rows.
    entry_rows = entry_rows if hot is None else entry_rows.distinct()
    timeline = probe_rows.unionByName(entry_rows, allowMissingColumns=True).withColumn(
        "stretch", F.lit(0)
    )

    if hot is not None:
        num_ranges = _RANGES_PER_TASK * int(
            probes.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        # Entries (null ``is_probe``) sort before probes with the same timestamp. Materialize to pin the partition ids.
        sort_keys = key, "instant", "is_probe", F.xxhash64(*timeline.columns)
        hot_rows = timeline.join(hot, key, "left_semi").repartitionByRange(
            num_ranges, *sort_keys
        )
        hot_rows = materialize(
            hot_rows.withColumn("stretch", F.spark_partition_id()), "stretches"
        )
        preceding_window = (
            Window.partitionBy(key)
            .orderBy("stretch")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        last_entries = hot_rows.groupBy(key, "stretch").agg(
            nearest("entry").alias("entry")
        )
        seed_entries = last_entries.withColumn(
            "entry", nearest("entry").over(preceding_window)
        )
        timeline = (
            timeline.join(hot, key, "left_anti")
            .unionByName(hot_rows)
            .unionByName(seed_entries, allowMissingColumns=True)
        )

    # A seed entry has a null ``instant``, so it sorts first in its range. The frame includes rows tied on ``instant``.
    running_window = Window.partitionBy(key, "stretch").orderBy(
        F.col("instant").asc_nulls_first()
    )
    filled = timeline.withColumn("entry", nearest("entry").over(running_window))
    return filled.filter("is_probe").select(*probes.columns, "entry")
