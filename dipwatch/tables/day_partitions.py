"""Partition the pageview table by day so that a daily check scans a single partition."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dipwatch.functions.numbers import zero_if_null
from dipwatch.operators.calendar import days_covered, received_between
from dipwatch.sources.lake import Lake
from dipwatch.sources.outputs import (
    clearing_unwritten_days,
    gathered,
    dynamic_overwrite_writer,
    small_splits,
)
from dipwatch.sources.schemas import MONITORED_FIELDS, find_schema_mismatches
from dipwatch.sources.scratch import create_scratch_path


class UnusableTableError(ValueError):
    """Raised when a table does not match the schema that the monitors require."""


def pageview_day_partitions(
    spark: SparkSession,
    root: str,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    regroup: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Copy pageviews unchanged into a day-partitioned table, then read back and profile each copied partition.

    Only partitions in the date range are overwritten, including those that no longer have any rows. The output
    directory can be used as the root of any job.
    """
    output = output or create_scratch_path(spark, "days")
    pageviews = received_between(
        Lake(spark, root).read_as_stored("pageview"), first_day, last_day
    )
    days = days_covered(Lake(spark, root).pageviews, first_day, last_day)
    clear_partition = (
        pageviews.drop("received_date").limit(0).write.mode("overwrite").parquet
    )
    with clearing_unwritten_days(
        spark, f"{output}/pageview.parquet", days, clear_partition
    ):
        write_days(pageviews, output, regroup)
    # Any nested field gives the size of an array of structs, and these fields are the cheapest to scan.
    test_count = F.array_size("ab_tests.completed")
    event_count = F.array_size("component_events.action")
    return (
        read_days(spark, output, first_day, last_day)
        .groupBy("received_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("page_view_id").alias("pageviews"),
            zero_if_null(F.sum(test_count)).alias("test_elements"),
            zero_if_null(F.sum(event_count)).alias("event_elements"),
            F.count_if(test_count.isNull()).alias("null_test_arrays"),
        )
    )


def write_days(pageviews: DataFrame, root: str, regroup: bool = False) -> None:
    """Overwrite the day partitions present in the input. Reject schemas on which monitors would count nothing.

    Each collector file spans only a few days, so by default rows are written without a shuffle, with each task
    sorting a small input split. If every input file spans many days, set ``regroup`` to repartition by day first
    and avoid small files.
    """
    mismatches = find_schema_mismatches(
        pageviews.schema, StructType.fromDDL(MONITORED_FIELDS)
    )
    if mismatches:
        raise UnusableTableError(
            f"Monitors can't run on these pageviews: {'; '.join(mismatches)}"
        )
    df = gathered(pageviews, "received_date") if regroup else pageviews
    with small_splits(pageviews.sparkSession):
        dynamic_overwrite_writer(df, "received_date").parquet(
            f"{root}/pageview.parquet"
        )


def read_days(
    spark: SparkSession, root: str, first_day: date | None, last_day: date | None
) -> DataFrame:
    """Read the pageviews in an inclusive date range, pruning all other partitions."""
    return received_between(Lake(spark, root).pageviews, first_day, last_day)
