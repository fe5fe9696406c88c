"""Reports on pageview data quality issues and drift, which affect totals even when no feature is broken."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dipwatch.functions.checks import failed_checks
from dipwatch.functions.numbers import zero_if_null
from dipwatch.functions.times import (
    HOURS_PER_DAY,
    check_time,
    count_distinct_hours,
    utc_date,
)
from dipwatch.operators.calendar import present_days
from dipwatch.operators.checks import join_thresholds
from dipwatch.operators.matching import drop_null_pageview_ids, match_monitors
from dipwatch.operators.skew import aggregate_by_key
from dipwatch.operators.totals import count_per_monitor, sum_impressions_where
from dipwatch.settings import TRAFFIC_DIMENSIONS
from dipwatch.sources.lake import Lake


def daily_load_health(spark: SparkSession, root: str) -> DataFrame:
    """Profile every day for missing hours and for nulls in the columns that monitors depend on."""
    pageviews = Lake(spark, root).pageviews
    profile = pageviews.groupBy("received_date").agg(
        F.count("*").alias("row_count"),
        count_distinct_hours("received_at").alias("hours_seen"),
        F.count_if(F.isnull("page_view_id")).alias("null_ids"),
        F.count_if(F.isnull("browser_version")).alias("null_versions"),
        F.count_if(F.isnull("path")).alias("null_paths"),
        F.count_if(F.isnull("device_type")).alias("null_devices"),
        F.count_if(zero_if_null(F.array_size("ab_tests.completed")) == 0).alias(
            "no_tests"
        ),
        F.count_if(zero_if_null(F.array_size("component_events.action")) == 0).alias(
            "no_events"
        ),
    )
    date_range = F.sequence(F.min("received_date"), F.max("received_date"))
    date_spine = pageviews.agg(date_range.alias("days")).select(
        F.explode("days").alias("received_date")
    )
    hours_seen = F.col("hours_seen")
    load_state = (
        F.when(hours_seen == 0, "missing")
        .when(hours_seen < HOURS_PER_DAY, "partial")
        .otherwise("complete")
    )
    return (
        date_spine.join(profile, "received_date", "left")
        .fillna(0)
        .withColumn("load_state", load_state)
    )


def late_arrival_impact(spark: SparkSession, root: str) -> DataFrame:
    """Count the false alerts that late-arriving records would cause in a noon run grouped by event date."""
    lake = Lake(spark, root)
    flagged_pageviews = (
        drop_null_pageview_ids(lake.pageviews)
        .filter(F.col("event_at").isNotNull())
        .withColumn("event_date", utc_date("event_at"))
        .withColumn("by_noon", F.col("received_at") < check_time("event_date"))
    )
    impression_keys = ["event_date", "browser_version", "page_view_id"]
    totals = (
        count_per_monitor(
            match_monitors(flagged_pageviews, lake.monitors),
            impression_keys,
            ["event_date"],
            flags=["by_noon"],
        )
        .groupBy("monitor_id", "event_date")
        .agg(
            sum_impressions_where(F.col("by_noon")).alias("noon_total"),
            F.sum("impressions").alias("final_total"),
        )
    )
    premature_alerts = failed_checks(F.col("noon_total"), "thresholds") - failed_checks(
        F.col("final_total"), "thresholds"
    )
    return join_thresholds(totals, lake.monitors).select(
        *totals.columns, premature_alerts.alias("premature_alerts")
    )


def _count_records_per_id(pageviews: DataFrame) -> DataFrame:
    version = F.col("browser_version")
    some_versions_null = F.count(version).between(1, F.count("*") - 1)
    return (
        pageviews.groupBy(*pageviews.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy("page_view_id")
        .agg(
            F.min("received_date").alias("first_date"),
            F.max("received_date").alias("last_date"),
            F.sum("copies").alias("records"),
            F.count("*").alias("forms"),
            (some_versions_null | (F.min(version) != F.max(version))).alias(
                "multi_version"
            ),
        )
    )


def repeated_pageview_audit(spark: SparkSession, root: str) -> DataFrame:
    """Count exact duplicates, re-sent pageviews and version conflicts by the date each pageview was first received."""
    pageviews = drop_null_pageview_ids(Lake(spark, root).full_pageviews)
    stats_per_id = aggregate_by_key(pageviews, "page_view_id", _count_records_per_id)
    return stats_per_id.groupBy("first_date").agg(
        F.count("*").alias("pageviews"),
        F.sum("records").alias("records"),
        F.sum(F.col("records") - F.col("forms")).alias("exact_copies"),
        F.count_if(F.col("forms") > 1).alias("resent_ids"),
        F.count_if(F.col("last_date") > F.col("first_date")).alias("multi_day_ids"),
        F.count_if("multi_version").alias("multi_version_ids"),
        F.max("records").alias("max_records"),
    )


def traffic_mix_drift(spark: SparkSession, root: str) -> DataFrame:
    """Measure drift in the device, version and country distributions between consecutive days with data.

    ``distance`` is the total variation distance: the share of rows that would have to change value for the two
    distributions to match.
    """
    pageviews = Lake(spark, root).pageviews
    day, days = F.col("received_date"), F.col("days")
    position = F.array_position(days, day).cast("int")
    calendar = (
        pageviews.groupBy(day)
        .agg(F.count("*").alias("day_rows"))
        .withColumn("days", present_days(pageviews))
        .select(
            day,
            "day_rows",
            F.get(days, position - 2).alias("previous_date"),
            F.get(days, position).alias("next_date"),
        )
    )
    share = F.col("count") / F.col("day_rows")
    zero_share = F.lit(0.0)
    # Emit each value's share twice, to compare it with both the previous and the next day.
    comparison_rows = F.stack(
        F.lit(2),
        day,
        "previous_date",
        share,
        zero_share,
        "next_date",
        day,
        zero_share,
        share,
    )
    current_share = F.col("now")
    previous_share = F.col("before")
    return (
        pageviews.unpivot(
            "received_date", list(TRAFFIC_DIMENSIONS), "dimension_name", "value"
        )
        .groupBy("dimension_name", "value", day)
        .count()
        .join(calendar, "received_date")
        .select(
            "dimension_name",
            "value",
            comparison_rows.alias("received_date", "previous_date", "now", "before"),
        )
        .dropna(subset=["received_date", "previous_date"])
        .groupBy("dimension_name", day, "previous_date", "value")
        .agg(F.sum(current_share).alias("now"), F.sum(previous_share).alias("before"))
        .groupBy("dimension_name", day, "previous_date")
        .agg(
            F.least(F.sum(F.abs(current_share - previous_share)) / 2, F.lit(1.0)).alias(
                "distance"
            ),
            F.count_if(previous_share == 0).alias("new_values"),
            F.count_if(current_share == 0).alias("gone_values"),
        )
    )
