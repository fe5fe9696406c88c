"""Backfill check results for all monitors over a date range."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dipwatch.functions.checks import failed_checks
from dipwatch.operators.calendar import days_covered
from dipwatch.operators.checks import join_thresholds
from dipwatch.operators.totals import compute_daily_counts
from dipwatch.sources.lake import Lake
from dipwatch.sources.literals import create_empty_table, create_literal_table
from dipwatch.sources.outputs import gathered, dynamic_overwrite_writer, read_output
from dipwatch.sources.scratch import create_scratch_path

RESULTS_SCHEMA = "monitor_id bigint, check_date date, total bigint, versions bigint, failed_checks bigint, acceptable boolean"
FINISHED_DAYS_SCHEMA = "check_date date"


def monitoring_backfill(
    spark: SparkSession,
    root: str,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    days_per_step: int = 60,
    redo: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Check every monitor on every day of a date range, including days without data, and return the results.

    The range defaults to the table's full range. Each batch of days is checked in one scan, overwritten in
    ``results`` and then checkpointed in ``finished_days``. A restart skips checkpointed days unless ``redo`` is set.
    """
    lake = Lake(spark, root)
    output = output or create_scratch_path(spark, "backfill")
    days = days_covered(lake.pageviews, first_day, last_day)
    if not days:
        return create_empty_table(spark, RESULTS_SCHEMA)

    in_range = F.col("check_date").between(days[0], days[-1])
    if not redo:
        checkpointed_days = (
            read_output(spark, f"{output}/finished_days", FINISHED_DAYS_SCHEMA)
            .filter(in_range)
            .distinct()
        )
        days = sorted(
            set(days) - {row.check_date for row in checkpointed_days.collect()}
        )
    for start in range(0, len(days), days_per_step):
        batch_days = days[start : start + days_per_step]
        results = gathered(check_days(lake, batch_days), "check_date", summary=True)
        dynamic_overwrite_writer(results, "check_date").parquet(f"{output}/results")
        finished_days = create_literal_table(
            spark, ({"check_date": day} for day in batch_days), FINISHED_DAYS_SCHEMA
        )
        finished_days.write.mode("append").parquet(f"{output}/finished_days")
    return read_output(spark, f"{output}/results", RESULTS_SCHEMA).filter(in_range)


def check_days(lake: Lake, days: list[date]) -> DataFrame:
    """Return every monitor's total, number of contributing versions and check result for each of the days."""
    totals = (
        compute_daily_counts(
            lake.pageviews_on(*days), lake.monitors, F.lit(days), "browser_version"
        )
        .groupBy("monitor_id", "check_date")
        .agg(
            F.sum("impressions").alias("total"),
            F.count_distinct(
                F.when(F.col("impressions") > 0, F.struct("browser_version"))
            ).alias("versions"),
        )
    )
    return (
        join_thresholds(totals, lake.monitors)
        .withColumn("failed_checks", failed_checks(F.col("total"), "thresholds"))
        .withColumn("acceptable", F.col("failed_checks") == 0)
        .drop("thresholds")
    )
