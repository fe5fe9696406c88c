"""How well the thresholds have served, and what they might be instead."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dipwatch.functions.checks import passes
from dipwatch.functions.numbers import floor_div, zero_if_null
from dipwatch.operators.calendar import present_days
from dipwatch.operators.checks import explode_thresholds, join_thresholds
from dipwatch.operators.edits import with_effective_edit
from dipwatch.operators.incidents import with_incident_coverage
from dipwatch.operators.totals import compute_daily_totals
from dipwatch.sources.lake import Lake


def threshold_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Suggest a threshold for each monitor: 80% of the 10th percentile of its totals on normal days.

    Normal days are those with pageviews and no recorded incident for the monitor.
    """
    lake = Lake(spark, root)
    normal_totals = (
        with_incident_coverage(
            compute_daily_totals(
                lake.pageviews, lake.monitors, present_days(lake.pageviews)
            ),
            lake.incidents,
        )
        .filter(~F.col("covered"))
        .groupBy("monitor_id")
        .agg(F.sort_array(F.collect_list("total")).alias("totals"))
    )
    day_count = F.array_size("totals")

    def get_quantile(denominator: int) -> Column:
        """Return the ``1 / denominator`` quantile: the total at 1-based rank ``ceil(day_count / denominator)``."""
        return F.get("totals", floor_div(day_count - 1, denominator).cast("int"))

    return lake.monitors.join(normal_totals, "monitor_id", "left").select(
        "monitor_id",
        zero_if_null(day_count).cast("bigint").alias("normal_days"),
        get_quantile(10).alias("low_total"),
        get_quantile(2).alias("median_total"),
        F.nullifzero(floor_div(get_quantile(10) * 4, 5)).alias("suggested"),
    )


def threshold_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Backtest every check over all days, and score its alerts against the recorded incidents."""
    lake = Lake(spark, root)
    daily_totals = with_incident_coverage(
        compute_daily_totals(lake.pageviews, lake.monitors), lake.incidents
    )
    has_alert = ~passes(F.col("total"), F.col("expected"))
    has_incident = F.col("covered")
    true_positives = F.count_if(has_alert & has_incident)
    return (
        explode_thresholds(lake.monitors)
        .join(daily_totals, "monitor_id", "left")
        .groupBy("monitor_id", "check_no")
        .agg(
            true_positives.alias("caught_days"),
            F.count_if(has_alert & ~has_incident).alias("false_days"),
            F.count_if(~has_alert & has_incident).alias("missed_days"),
            F.count_if(~has_alert & ~has_incident).alias("quiet_days"),
            F.try_divide(true_positives, F.count_if(has_alert)).alias(
                "alert_precision"
            ),
            F.try_divide(true_positives, F.count_if(has_incident)).alias(
                "alert_recall"
            ),
        )
    )


def point_in_time_checks(spark: SparkSession, root: str) -> DataFrame:
    """Check each historical daily total against the threshold edit in effect as of its scheduled noon run."""
    lake = Lake(spark, root)
    expected = F.when(F.col("threshold") > 0, F.col("threshold").cast("bigint"))
    return with_effective_edit(
        compute_daily_totals(lake.pageviews, lake.monitors), lake.edits
    ).select(
        "monitor_id",
        "check_date",
        "total",
        "edit_id",
        expected.alias("expected"),
        passes(F.col("total"), expected).alias("acceptable"),
    )


def alert_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Merge the consecutive failed days of each check into episodes, so that a long outage is reported as one row."""
    lake = Lake(spark, root)
    day = F.col("check_date")
    totals = join_thresholds(
        compute_daily_totals(lake.pageviews, lake.monitors), lake.monitors
    )
    checks = explode_thresholds(
        totals.withColumn(
            "is_last", day == F.max(day).over(Window.partitionBy("monitor_id"))
        )
    )
    # Gaps and islands: date minus row number is constant across consecutive failures, so it identifies the episode.
    failure_number = F.row_number().over(
        Window.partitionBy("monitor_id", "check_no").orderBy(day)
    )
    return (
        checks.filter(~passes(F.col("total"), F.col("expected")))
        .withColumn("episode", F.date_sub(day, failure_number))
        .groupBy("monitor_id", "check_no", "episode")
        .agg(
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
            F.count("*").alias("failed_days"),
            F.min("total").alias("lowest_total"),
            F.bool_or("is_last").alias("ongoing"),
        )
        .drop("episode")
    )
