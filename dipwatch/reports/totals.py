"""Breakdowns of monitor totals by app version, page, browser and platform."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dipwatch.functions.pageviews import page_path
from dipwatch.operators.calendar import DAYS_PER_WEEK
from dipwatch.operators.catalogue import PAIR, active_monitors
from dipwatch.operators.matching import drop_null_pageview_ids, match_monitors
from dipwatch.operators.totals import (
    IMPRESSION_KEYS,
    compute_daily_totals,
    distinct_per_monitor,
)
from dipwatch.settings import PLATFORMS
from dipwatch.sources.lake import Lake


def version_overcount(spark: SparkSession, root: str) -> DataFrame:
    """Measure how much each daily total, which is summed across app versions, overcounts distinct pageviews."""
    lake = Lake(spark, root)
    return (
        distinct_per_monitor(
            match_monitors(drop_null_pageview_ids(lake.pageviews), lake.monitors),
            *IMPRESSION_KEYS,
        )
        .groupBy("monitor_id", "received_date", "page_view_id")
        .agg(F.count("*").alias("versions"))
        .groupBy("monitor_id", "received_date")
        .agg(
            F.sum("versions").alias("total"),
            F.count("*").alias("pageviews"),
            F.count_if(F.col("versions") > 1).alias("multi_version_ids"),
        )
        .withColumn("overcount_ratio", F.col("total") / F.col("pageviews"))
    )


def top_impression_paths(
    spark: SparkSession, root: str, *, pages: int = 10
) -> DataFrame:
    """Return each monitor's top pages by impressions, with their share of its impressions across all pages."""
    lake = Lake(spark, root)
    pageviews = (
        drop_null_pageview_ids(lake.pageviews)
        .filter(F.col("path").isNotNull())
        .withColumn("page", page_path())
    )
    page_counts = (
        distinct_per_monitor(
            match_monitors(pageviews, lake.monitors), "page", "page_view_id"
        )
        .groupBy("monitor_id", "page")
        .agg(F.count("*").alias("impressions"))
    )
    # The window computes only a filtered rank, so Spark pushes down the limit and each task shuffles just its top N.
    rank = F.row_number().over(
        Window.partitionBy("monitor_id").orderBy(F.desc("impressions"), "page")
    )
    top_pages = page_counts.withColumn("page_rank", rank).filter(
        F.col("page_rank") <= pages
    )
    monitor_totals = page_counts.groupBy("monitor_id").agg(
        F.sum("impressions").alias("all_pages")
    )
    share = F.col("impressions") / F.col("all_pages")
    return top_pages.join(monitor_totals, "monitor_id").select(
        "monitor_id",
        "page_rank",
        "page",
        "impressions",
        share.alias("impression_share"),
    )


def heavy_browser_inflation(
    spark: SparkSession, root: str, *, fair_count: int = 5
) -> DataFrame:
    """Measure how much of each daily count comes from highly active browsers, which could mask an outage.

    ``capped_impressions`` is the count with each browser's contribution capped at ``fair_count``.
    """
    lake = Lake(spark, root)
    matched = match_monitors(
        drop_null_pageview_ids(lake.pageviews).filter(F.col("browser_id").isNotNull()),
        lake.monitors,
    )
    count = F.col("count")
    # Group browsers with equal counts first, so that ties for the top browser are broken deterministically.
    return (
        distinct_per_monitor(matched, "received_date", "browser_id", "page_view_id")
        .groupBy("monitor_id", "received_date", "browser_id")
        .count()
        .groupBy("monitor_id", "received_date", "count")
        .agg(F.count("*").alias("browsers"), F.min("browser_id").alias("browser_id"))
        .groupBy("monitor_id", "received_date")
        .agg(
            F.sum("browsers").alias("browsers"),
            F.sum(count * F.col("browsers")).alias("impressions"),
            F.sum(F.least(count, F.lit(fair_count)) * F.col("browsers")).alias(
                "capped_impressions"
            ),
            F.max_by("browser_id", count).alias("top_browser_id"),
            (F.max(count) / F.sum(count * F.col("browsers"))).alias("top_share"),
        )
    )


def platform_weekly_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Pivot each feature's daily totals and week-over-week ratios by platform."""
    lake = Lake(spark, root)
    prior_week_total = F.lag("total", DAYS_PER_WEEK).over(
        Window.partitionBy("monitor_id").orderBy("check_date")
    )
    pivot_cols = (
        F.max(F.when(F.col("platform_id") == platform, F.col(measure))).alias(
            f"{platform}_{measure}"
        )
        for measure in ("total", "ratio")
        for platform in PLATFORMS
    )
    return (
        compute_daily_totals(lake.pageviews, lake.monitors)
        .withColumn("ratio", F.try_divide("total", prior_week_total))
        .join(active_monitors(lake.monitors).select("monitor_id", *PAIR), "monitor_id")
        .groupBy("feature_id", "check_date")
        .agg(*pivot_cols)
    )
