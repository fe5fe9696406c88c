"""Custom monitors defined by user-supplied conditions."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dipwatch.functions import alerts
from dipwatch.functions.run_states import FAILED, SUCCEEDED
from dipwatch.operators.isolation import count_isolated, tag_by_conditions
from dipwatch.settings import DEFAULT_STAGE, yesterday
from dipwatch.sources.lake import Lake
from dipwatch.sources.outputs import overwrite_check_date
from dipwatch.sources.scratch import create_scratch_path

Conditions = Mapping[str, str | Column]


def custom_monitors_isolated(
    spark: SparkSession,
    root: str,
    *,
    conditions: Conditions,
    day: date | None = None,
    stage: str = DEFAULT_STAGE,
    team: str = "custom-monitors",
    output: str | None = None,
) -> DataFrame:
    """Count a day's impressions for each named condition, reporting failures without aborting the run.

    A condition is a boolean column or SQL expression on a pageview row. Each one that is invalid or raises an
    error gets a row in the day's partition of the ``custom_alerts`` table, routed to ``team`` in production.
    """
    day = day or yesterday()
    pageviews = Lake(spark, root).full_pageviews.filter(F.col("received_date") == day)

    def tag_pageviews(names: Sequence[str]) -> DataFrame:
        return tag_by_conditions(
            pageviews, {name: _as_column(conditions[name]) for name in names}
        )

    totals = count_isolated(spark, list(conditions), tag_pageviews).totals
    has_error = F.col("error_text").isNotNull()
    failure_alerts = totals.filter(has_error).select(
        "monitor_name",
        alerts.alert_target(F.lit(stage), F.lit(team)).alias("alert_target"),
        alerts.alert_subject("monitor_name").alias("subject"),
        F.lit(alerts.RUN_FAILED_MESSAGE).alias("message"),
        "error_text",
    )
    overwrite_check_date(
        output or create_scratch_path(spark, "custom"),
        day,
        custom_alerts=failure_alerts,
    )
    run_state = F.when(has_error, FAILED).otherwise(SUCCEEDED)
    return totals.select(
        "monitor_name", run_state.alias("run_state"), "total", "error_text"
    )


def _as_column(condition: str | Column) -> Column:
    return F.expr(condition) if isinstance(condition, str) else condition
