"""Idempotent writers for plain Parquet output tables that any engine can read."""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from dipwatch.operators.joins import without
from dipwatch.sources import files
from dipwatch.sources.literals import create_empty_table

Tables = Mapping[str, DataFrame]

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"

# Maximum split size for tasks that sort their entire input. Rows take about 10x their on-disk size in memory.
SORTED_SPLIT_BYTES = 32 << 20


def read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an output table with columns in schema order, or return an empty DataFrame if it doesn't exist."""
    if not files.exists(spark, path):
        return create_empty_table(spark, schema)
    return (
        spark.read.schema(schema)
        .parquet(path)
        .select(*StructType.fromDDL(schema).names)
    )


def read_back(rows: DataFrame, path: str) -> DataFrame:
    """Read the full table at ``path`` using the schema and column order of ``rows``."""
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def gathered(rows: DataFrame, column: str, *, summary: bool = False) -> DataFrame:
    """Shuffle rows by the output partition column to avoid writing one small file per task and partition.

    Rebalancing splits large partitions across tasks as needed. A ``summary`` table has a bounded number of rows
    per partition, so it is repartitioned across all cores instead because opening files dominates its cost.
    """
    if summary:
        return rows.repartition(
            rows.sparkSession.sparkContext.defaultParallelism, column
        )
    return rows.hint("rebalance", column)


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size at ``SORTED_SPLIT_BYTES``, keeping a smaller session setting.

    A partitioned write sorts each task's rows in memory. Without a ``gathered`` shuffle, that is an entire split.
    """
    amount, unit = re.fullmatch(
        r"(\d+)([kmgtp]?)b?", spark.conf.get(MAX_PARTITION_BYTES_KEY).strip().lower()
    ).groups()
    if int(amount) * 1024 ** "bkmgtp".index(unit or "b") <= SORTED_SPLIT_BYTES:
        yield
        return
    original_value = spark.conf.get(MAX_PARTITION_BYTES_KEY, None)
    spark.conf.set(MAX_PARTITION_BYTES_KEY, SORTED_SPLIT_BYTES)
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(MAX_PARTITION_BYTES_KEY)
        else:
            spark.conf.set(MAX_PARTITION_BYTES_KEY, original_value)


def dynamic_overwrite_writer(rows: DataFrame, column: str) -> DataFrameWriter:
    """Return a writer that overwrites only the partitions present in ``rows``."""
    return (
        rows.write.partitionBy(column)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )


def overwrite_partitions(
    rows: DataFrame, path: str, column: str, *, summary: bool = False
) -> DataFrame:
    """Overwrite the partitions present in ``rows`` and return the full table."""
    dynamic_overwrite_writer(gathered(rows, column, summary=summary), column).parquet(
        path
    )
    return read_back(rows, path)


@contextmanager
def clearing_unwritten_days(
    spark: SparkSession, path: str, days: Sequence[date], clear: Callable[[str], None]
) -> Iterator[None]:
    """After the block, call ``clear`` on each existing partition directory for ``days`` that it didn't rewrite.

    Dynamic partition overwrite skips dates that no longer have any rows, which would leave stale data behind.
    """
    target_days = set(map(str, days))
    day_dirs = [
        f"{path}/{name}"
        for name in files.list_names(spark, path)
        if name.partition("=")[2] in target_days
    ]
    files_before = {day_dir: files.list_names(spark, day_dir) for day_dir in day_dirs}
    yield
    for day_dir in day_dirs:
        # Spark generates unique file names on every write, so an unchanged listing means nothing was written.
        if files.list_names(spark, day_dir) == files_before[day_dir]:
            clear(day_dir)


def overwrite_days(rows: DataFrame, path: str, days: Sequence[date]) -> DataFrame:
    """Overwrite the given ``received_date`` partitions with ``rows`` and return the full table.

    Dates in ``days`` that have no rows are truncated. Other partitions are left unchanged.
    """
    truncate_partition = (
        rows.drop("received_date").limit(0).write.mode("overwrite").parquet
    )
    with clearing_unwritten_days(rows.sparkSession, path, days, truncate_partition):
        dynamic_overwrite_writer(rows, "received_date").parquet(path)
    return read_back(rows, path)


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path``, even if ``rows`` is empty, and return the written table."""
    rows.write.mode("overwrite").parquet(path)
    return read_back(rows, path)


def append_new(rows: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Append rows whose keys are not yet in the outbox table and return the full table.

    The table is append-only, so a sender can consume it as a stream, and rerunning an interrupted job writes
    only the missing rows. ``rows`` must be unique by ``keys``.
    """
    is_new = not files.exists(rows.sparkSession, path)
    (rows if is_new else without(rows, read_back(rows, path), keys)).write.mode(
        "append"
    ).parquet(path)
    return read_back(rows, path)


def write_together(
    tables: Tables, write_fn: Callable[[str, DataFrame], DataFrame]
) -> Tables:
    """Call ``write_fn(name, rows)`` concurrently for independent tables and return the results by table name."""
    spark = next(iter(tables.values())).sparkSession
    with ThreadPoolExecutor(len(tables)) as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(spark)(write_fn), name, tables[name]
            )
            for name in tables
        }
    return {name: future.result() for name, future in futures.items()}


def overwrite_tables(output: str, **tables: DataFrame) -> Tables:
    """Overwrite each named table under ``output`` and return the written tables."""
    return write_together(
        tables, lambda name, rows: overwrite_table(rows, f"{output}/{name}")
    )


def overwrite_check_date(output: str, day: date, **tables: DataFrame) -> Tables:
    """Overwrite one ``check_date`` partition of each named table and return the written partitions.

    An empty DataFrame truncates its partition, so a rerun with no failures clears that day's alerts.
    """
    return write_together(
        tables,
        lambda name, rows: overwrite_table(rows, f"{output}/{name}/check_date={day}"),
    )
