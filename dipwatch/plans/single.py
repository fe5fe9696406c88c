"""Run a single monitor end to end, to test a new rule or investigate an alert."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dipwatch.functions.alerts import alert_target
from dipwatch.functions.checks import check_message
from dipwatch.operators.catalogue import UnknownMonitorError, find_monitors
from dipwatch.operators.checks import build_alerts, evaluate_checks
from dipwatch.operators.isolation import count_isolated
from dipwatch.operators.matching import match_single_rule
from dipwatch.settings import DEFAULT_STAGE, yesterday
from dipwatch.sources.lake import Lake
from dipwatch.sources.literals import create_empty_table, create_literal_table
from dipwatch.sources.outputs import overwrite_table
from dipwatch.sources.scratch import create_scratch_path

log = logging.getLogger(__name__)

_RESULTS_SCHEMA = "check_no int, actual bigint, expected bigint, acceptable boolean, information string"
_OUTCOME_SCHEMA = "feature_id string, platform_id string, thresholds array<int>, total bigint, error_text string"


def run_monitor(
    spark: SparkSession,
    root: str,
    *,
    feature_id: str,
    platform_id: str,
    day: date | None = None,
    stage: str = DEFAULT_STAGE,
    output: str | None = None,
) -> DataFrame:
    """Run the monitor for one feature and platform on ``day`` (default: yesterday) and return each check's result.

    If a check fails or the monitor can't run, one row is written to its partition of ``monitor_alerts``. Logs the
    failed checks, or a summary if all pass, and any duplicate monitors for the pair, which are skipped. Raises
    ``UnknownMonitorError`` if the catalogue has no runnable monitor for the ids.
    """
    lake, day, output = (
        Lake(spark, root),
        day or yesterday(),
        output or create_scratch_path(spark, "single"),
    )
    monitor, *duplicates = find_monitors(
        lake.features, lake.monitors, feature_id, platform_id
    )
    for duplicate in duplicates:
        log.warning(
            "Monitor %s is not run: monitor %s is in force for its pair.",
            duplicate.monitor_id,
            monitor.monitor_id,
        )

    def tag_pageviews(names: Sequence[str]) -> DataFrame:
        return match_single_rule(lake.pageviews_on(day), monitor).withColumn(
            "monitor_name", F.lit(names[0])
        )

    outcome = count_isolated(
        spark, [f"{feature_id}/{platform_id}"], tag_pageviews
    ).totals.first()
    totals = create_literal_table(
        spark, [monitor.asDict() | outcome.asDict()], _OUTCOME_SCHEMA
    )
    alert = build_alerts(
        totals, alert_target(F.lit(stage)), F.col("total").isNull(), "error_text"
    )
    overwrite_table(
        alert,
        f"{output}/monitor_alerts/check_date={day}/monitor_id={monitor.monitor_id}",
    )
    if outcome.total is not None:
        (message,) = totals.select(check_message(F.col("total"), "thresholds")).first()
        log.info("Checked %s on %s for %s.\n%s", feature_id, platform_id, day, message)
    return evaluate_checks(totals).drop("pct_change")


def single_monitor_run(
    spark: SparkSession,
    root: str,
    *,
    feature_id: str,
    platform_id: str,
    day: date | None = None,
    stage: str = DEFAULT_STAGE,
    output: str | None = None,
) -> DataFrame:
    """Call ``run_monitor``, logging the error and returning an empty DataFrame if the ids are unknown."""
    try:
        return run_monitor(
            spark,
            root,
            feature_id=feature_id,
            platform_id=platform_id,
            day=day,
            stage=stage,
            output=output,
        )
    except UnknownMonitorError as error:
        log.error("%s", error)
        return create_empty_table(spark, _RESULTS_SCHEMA)
