"""Reports on app release adoption and component regressions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dipwatch.functions.numbers import to_wide_decimal
from dipwatch.functions.pageviews import viewed_types
from dipwatch.functions.times import DAY, add_micros, utc_date
from dipwatch.operators.calendar import DAYS_PER_WEEK
from dipwatch.operators.matching import drop_null_pageview_ids
from dipwatch.operators.substrings import match_substrings
from dipwatch.sources.lake import Lake

TRIAL_PERIOD = DAYS_PER_WEEK * DAY


def _prepare_platform_tables(lake: Lake) -> tuple[DataFrame, DataFrame]:
    """Return releases and their platforms' pageviews, with the uppercased platform ID as join key ``device_text``."""
    releases = lake.releases.withColumn("device_text", F.upper("platform_id"))
    return releases, match_substrings(
        drop_null_pageview_ids(lake.pageviews), "device_type", releases, "device_text"
    )


def release_regression_check(spark: SparkSession, root: str) -> DataFrame:
    """Compare each release's first-week component view rates with those of the platform's other versions.

    A release is flagged as ``regressed`` if its view rate is less than half of that baseline.
    """
    releases, pageviews = _prepare_platform_tables(Lake(spark, root))
    trial_start = F.col("released_at")
    trial_end = add_micros("released_at", TRIAL_PERIOD)
    trial_days = releases.withColumnRenamed(
        "browser_version", "new_version"
    ).withColumn(
        "day", F.explode(F.sequence(utc_date(trial_start), utc_date(trial_end)))
    )
    # Append a null component type to every pageview, so the null group holds each cohort's total pageview count.
    component_types = F.array_append(F.coalesce(viewed_types(), F.array()), None)
    is_new = F.col("is_new")
    is_total_row = F.col("component_type").isNull()
    view_counts = (
        pageviews.select(
            "*", utc_date("received_at").alias("day"), component_types.alias("types")
        )
        .join(trial_days, ["device_text", "day"])
        .filter(
            (F.col("received_at") >= trial_start) & (F.col("received_at") < trial_end)
        )
        .select(
            "release_id",
            F.col("browser_version").eqNullSafe(F.col("new_version")).alias("is_new"),
            "page_view_id",
            F.explode_outer("types").alias("component_type"),
        )
        .distinct()
        .groupBy("release_id", "component_type")
        .agg(
            F.count_if(is_new).alias("new_views"),
            F.count_if(~is_new).alias("old_views"),
        )
    )

    def get_cohort_total(views_col: str) -> Column:
        return F.max(F.when(is_total_row, F.col(views_col))).over(
            Window.partitionBy("release_id")
        )

    cohort_counts = view_counts.select(
        "release_id",
        "component_type",
        get_cohort_total("new_views").alias("new_pageviews"),
        "new_views",
        get_cohort_total("old_views").alias("old_pageviews"),
        "old_views",
    )
    new_rate = F.try_divide("new_views", "new_pageviews")
    old_rate = F.try_divide("old_views", "old_pageviews")
    regressed = 2 * to_wide_decimal("new_views") * F.col(
        "old_pageviews"
    ) < to_wide_decimal("old_views") * F.col("new_pageviews")
    return cohort_counts.filter(~is_total_row).withColumns(
        {"rate_ratio": F.try_divide(new_rate, old_rate), "regressed": regressed}
    )


def version_adoption(spark: SparkSession, root: str) -> DataFrame:
    """Break down each platform's daily pageviews by how many releases behind their version was when received.

    Releases are numbered chronologically, so the lag is the latest release number at that time minus the version's.
    Releases are deduplicated by platform and version, keeping the earliest release time.
    """
    releases, pageviews = _prepare_platform_tables(Lake(spark, root))
    by_version = releases.groupBy("platform_id", "device_text", "browser_version")
    intervals = _build_release_intervals(
        by_version.agg(F.min("released_at").alias("released_at"))
    )
    received_at = F.col("received_at")
    start = F.col("released_at")
    end = F.col("replaced_at")
    # Bin the range join by day. Pageview dates are clamped to the platform's first and last release dates.
    bounds = intervals.groupBy("platform_id", "device_text").agg(
        F.min(start).alias("first"), F.max(start).alias("last")
    )
    days = F.sequence(
        utc_date(F.coalesce(start, end)), utc_date(F.coalesce(end, start))
    )
    interval_days = intervals.select(
        "platform_id", "newest", start, end, F.explode(days).alias("day")
    )
    release_numbers = intervals.select(
        "platform_id", "browser_version", F.col("newest").alias("own")
    )
    releases_behind = F.greatest("newest", "own") - F.col("own")
    counts = (
        pageviews.join(bounds, "device_text")
        .withColumn("day", utc_date(F.least(F.greatest(received_at, "first"), "last")))
        .join(interval_days, ["platform_id", "day"])
        .filter(
            (start.isNull() | (start <= received_at))
            & (end.isNull() | (received_at < end))
        )
        .join(release_numbers, ["platform_id", "browser_version"], "left")
        .groupBy(
            "platform_id",
            "received_date",
            releases_behind.cast("int").alias("releases_behind"),
        )
        .agg(F.count_distinct("page_view_id").alias("pageviews"))
    )
    daily_total = F.sum("pageviews").over(
        Window.partitionBy("platform_id", "received_date")
    )
    return counts.withColumn("traffic_share", F.col("pageviews") / daily_total)


def _build_release_intervals(releases: DataFrame) -> DataFrame:
    """Add each release's sequence number (``newest``) and the time it was superseded (``replaced_at``).

    Each platform also gets an open-ended interval for the time before its first release.
    """
    window = Window.partitionBy("platform_id").orderBy("released_at")
    initial_intervals = releases.select("platform_id", "device_text").distinct()
    return releases.unionByName(
        initial_intervals, allowMissingColumns=True
    ).withColumns(
        {
            "newest": F.count("released_at").over(window),
            "replaced_at": F.lead("released_at").over(window),
        }
    )
