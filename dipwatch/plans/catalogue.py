"""Jobs driven by the ``features`` and ``monitors`` tables, where adding a monitor means adding a row."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dipwatch.functions.alerts import alert_subject, alert_target
from dipwatch.functions.checks import check_message, failed_checks
from dipwatch.operators.catalogue import (
    PAIR,
    catalogue_problems,
    scheduled_monitors,
    scheduled_pairs,
    duplicate_monitors,
)
from dipwatch.operators.checks import build_alerts, evaluate_checks, join_thresholds
from dipwatch.operators.isolation import count_monitors
from dipwatch.operators.totals import compute_daily_totals
from dipwatch.settings import DEFAULT_STAGE, yesterday
from dipwatch.sources.lake import Lake
from dipwatch.sources.outputs import overwrite_check_date
from dipwatch.sources.scratch import create_scratch_path


def catalogue_monitoring_run(
    spark: SparkSession,
    root: str,
    *,
    day: date | None = None,
    stage: str = DEFAULT_STAGE,
    output: str | None = None
) -> DataFrame:
    """Check every listed feature/platform pair for one day (default: yesterday) and return each pair's outcome.

    The outcome is 'ok', 'alert', or 'error' if the pair's monitor is missing or fails to run. Errors don't affect
    other pairs, and a monitor that fails to run raises an alert with its ``error_text``. The day's partition is
    overwritten in ``counts``, ``results``, ``alerts`` and ``problems``. The ``problems`` table lists catalogue
    validation errors, and a pair's duplicate monitors as 'not_run'.
    """
    lake, day = Lake(spark, root), day or yesterday()
    features, monitors = lake.features, lake.monitors
    run = count_monitors(lake.pageviews_on(day), scheduled_monitors(features, monitors))
    pairs = scheduled_pairs(features, monitors).join(run.totals, "monitor_id", "left")
    monitor_totals = monitors.join(run.totals, "monitor_id")
    total = F.col("total")
    overwrite_check_date(
        output or create_scratch_path(spark, "catalogue"),
        day,
        counts=run.counts,
        results=evaluate_checks(monitor_totals, "monitor_id", *PAIR),
        alerts=build_alerts(
            monitor_totals,
            alert_target(F.lit(stage)),
            total.isNull(),
            "monitor_id",
            "error_text",
        ),
        problems=catalogue_problems(features, monitors).unionByName(
            duplicate_monitors(monitors), True
        ),
    )
    num_failed = F.when(total.isNotNull(), failed_checks(total, "thresholds"))
    return pairs.select(
        *PAIR,
        F.when(total.isNull(), "error")
        .when(num_failed > 0, "alert")
        .otherwise("ok")
        .alias("outcome"),
        total,
        num_failed.alias("failed_checks"),
        F.when(num_failed > 0, alert_subject("feature_id")).alias("subject"),
    )


def catalogue_validation(spark: SparkSession, root: str) -> DataFrame:
    """Return the catalogue's validation errors, one row per pair and problem, without reading pageviews."""
    lake = Lake(spark, root)
    return catalogue_problems(lake.features, lake.monitors)


def check_history(
    spark: SparkSession, root: str, *, failed_only: bool = False
) -> DataFrame:
    """Give the result of every check on every day, with its distance from the threshold in figures and words."""
    lake = Lake(spark, root)
    totals = join_thresholds(
        compute_daily_totals(lake.pageviews, lake.monitors), lake.monitors
    )
    results = evaluate_checks(totals, "monitor_id", "check_date")
    return results.filter(~F.col("acceptable")) if failed_only else results


def check_summary_messages(spark: SparkSession, root: str) -> DataFrame:
    """Build a summary message per monitor and day, listing the failed checks, or all checks if none failed."""
    lake = Lake(spark, root)
    total = F.col("total")
    return join_thresholds(
        compute_daily_totals(lake.pageviews, lake.monitors), lake.monitors
    ).select(
        "monitor_id",
        "check_date",
        (failed_checks(total, "thresholds") > 0).alias("alert"),
        check_message(total, "thresholds").alias("message"),
    )
