"""The daily job for monitors defined in code."""

import uuid
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dipwatch.functions.alerts import alert_target
from dipwatch.operators.catalogue import PAIR
from dipwatch.operators.checks import ALERT_COLUMNS, build_alerts, evaluate_checks
from dipwatch.operators.isolation import count_isolated
from dipwatch.plans.builtin import (
    BUILTIN_MONITORS,
    Monitor,
    build_monitor_table,
    tag_matches,
)
from dipwatch.settings import DEFAULT_STAGE, PRODUCTION, yesterday
from dipwatch.sources.lake import Lake
from dipwatch.sources.outputs import Tables, overwrite_check_date
from dipwatch.sources.scratch import create_scratch_path


def check_day(
    lake: Lake, day: date, monitors: Sequence[Monitor], stage: str, output: str
) -> Tables:
    """Run the monitors for one day and overwrite that day's partition of ``counts``, ``results`` and ``alerts``.

    A monitor that fails to run gets results with a null total and its own alert, without affecting the others.
    Each alert includes the run id and a ``counts_path`` pointing to the underlying counts.
    """
    monitors_by_name = {monitor.name: monitor for monitor in monitors}

    def tag_pageviews(names: Sequence[str]) -> DataFrame:
        return tag_matches(
            lake.pageviews_on(day), [monitors_by_name[name] for name in names]
        )

    run = count_isolated(lake.spark, list(monitors_by_name), tag_pageviews)
    definitions = build_monitor_table(lake.spark, list(monitors_by_name.values()))
    totals = run.totals.join(definitions, "monitor_name")
    run_failed = F.col("error_text").isNotNull()
    run_id = F.lit(uuid.uuid4().hex).alias("run_id")
    counts_path = F.lit(f"{output}/counts/check_date={day}").alias("counts_path")
    return overwrite_check_date(
        output,
        day,
        counts=run.counts.join(definitions, "monitor_name").select(
            *PAIR, "browser_version", "impressions", run_id
        ),
        results=evaluate_checks(totals, *PAIR).select("*", run_id),
        alerts=build_alerts(
            totals,
            alert_target(F.lit(stage)),
            run_failed,
            run_id,
            counts_path,
            "error_text",
        ),
    )


def run_daily(
    spark: SparkSession,
    root: str,
    *,
    today: date | None = None,
    stage: str = DEFAULT_STAGE,
    output: str | None = None,
) -> DataFrame:
    """Check yesterday's pageviews with the built-in monitors, and write counts, results and alerts.

    ``today`` defaults to the current UTC date. Returns each check's result.
    """
    tables = check_day(
        Lake(spark, root),
        yesterday(today),
        BUILTIN_MONITORS,
        stage,
        output or create_scratch_path(spark, "daily"),
    )
    return tables["results"].select(
        *PAIR, "actual", "expected", "acceptable", "information"
    )


def daily_monitoring_run(
    spark: SparkSession,
    root: str,
    *,
    day: date | None = None,
    stage: str = DEFAULT_STAGE,
    output: str | None = None,
) -> DataFrame:
    """Run the daily job for ``day`` (default: yesterday) as it would have run on the following day."""
    return run_daily(
        spark, root, today=day and day + timedelta(days=1), stage=stage, output=output
    )


def daily_alert_preview(
    spark: SparkSession, root: str, *, day: date | None = None
) -> DataFrame:
    """Return the alerts that the daily job would raise in production, without writing to its tables."""
    tables = check_day(
        Lake(spark, root),
        day or yesterday(),
        BUILTIN_MONITORS,
        PRODUCTION,
        create_scratch_path(spark, "preview"),
    )
    return tables["alerts"].select(*ALERT_COLUMNS)
