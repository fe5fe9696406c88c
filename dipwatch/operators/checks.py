"""Evaluate totals against thresholds to produce check results and alerts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dipwatch.functions import alerts
from dipwatch.functions.checks import (
    check_message,
    describe_result,
    failed_checks,
    passes,
    percentage_change,
)

RESULT_COLUMNS = (
    "check_no",
    "actual",
    "expected",
    "acceptable",
    "pct_change",
    "information",
)
ALERT_COLUMNS = (
    "feature_id",
    "platform_id",
    "alert_target",
    "reason",
    "subject",
    "message",
)


def join_thresholds(df: DataFrame, monitors: DataFrame) -> DataFrame:
    """Add the ``thresholds`` of each row's monitor."""
    return df.join(monitors.select("monitor_id", "thresholds"), "monitor_id")


def explode_thresholds(df: DataFrame) -> DataFrame:
    """Explode the positive ``thresholds`` into ``expected``, with the 1-based array position as ``check_no``."""
    return (
        df.select("*", F.posexplode("thresholds").alias("check_no", "expected"))
        .filter(F.col("expected") > 0)
        .withColumns(
            {
                "check_no": F.col("check_no") + 1,
                "expected": F.col("expected").cast("bigint"),
            }
        )
        .drop("thresholds")
    )


def evaluate_checks(totals: DataFrame, *keys: str) -> DataFrame:
    """Evaluate each ``total`` against its ``thresholds``, returning the keys and ``RESULT_COLUMNS`` per check."""
    total = F.col("total")
    expected = F.col("expected")
    result_exprs = {
        "actual": total,
        "acceptable": passes(total, expected),
        "pct_change": percentage_change(total, expected),
        "information": describe_result(total, expected),
    }
    return (
        explode_thresholds(totals)
        .withColumns(result_exprs)
        .select(*keys, *RESULT_COLUMNS)
    )


def build_alerts(
    totals: DataFrame, target: Column, run_failed: Column, *keys: Column | str
) -> DataFrame:
    """Return the keys and ``ALERT_COLUMNS`` for each monitor run that failed or whose ``total`` fails a check."""
    total = F.col("total")
    alert_exprs = {
        "alert_target": target,
        "reason": F.when(run_failed, alerts.RUN_FAILED).otherwise(alerts.CHECK_FAILED),
        "subject": alerts.alert_subject("feature_id"),
        "message": F.when(run_failed, alerts.RUN_FAILED_MESSAGE).otherwise(
            check_message(total, "thresholds")
        ),
    }
    failures = totals.filter(run_failed | (failed_checks(total, "thresholds") > 0))
    return failures.withColumns(alert_exprs).select(*keys, *ALERT_COLUMNS)
