"""Reports on monitor rules: filter funnels, near misses, overlap and coverage gaps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dipwatch.functions.numbers import zero_if_null
from dipwatch.functions.rules import any_elements_match, same_element_matches
from dipwatch.operators.calendar import explode_rows, present_days
from dipwatch.operators.elements import explode_platforms
from dipwatch.operators.matching import (
    get_candidate_records,
    drop_null_pageview_ids,
    match_monitors_loosely,
    match_monitors,
)
from dipwatch.operators.substrings import match_substrings_or_empty
from dipwatch.operators.totals import count_per_monitor, sum_impressions_where
from dipwatch.sources.lake import Lake
from dipwatch.sources.scratch import materialize

# Maps each kind of monitored signal to the nested pageview field that holds its name.
_SIGNAL_FIELD_PATHS = {
    "test": "ab_tests.name",
    "component": "component_events.component.type",
}


def monitor_filter_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Count the rows remaining after each of a monitor's filters, to show which one caused a drop in its total.

    ``loose_rows`` satisfy the two element predicates on any array elements, ``matched_rows`` on the same element.
    """
    lake = Lake(spark, root)
    match_counts = (
        get_candidate_records(lake.pageviews, lake.monitors)
        .select(
            "monitor_id",
            "received_date",
            any_elements_match().alias("loose"),
            same_element_matches().alias("matched"),
        )
        .groupBy("monitor_id", "received_date")
        .agg(
            F.count_if("loose").alias("loose_rows"),
            F.count_if("matched").alias("matched_rows"),
        )
    )
    scope_counts = count_records_in_scope(lake.pageviews, lake.monitors)
    return scope_counts.join(
        match_counts, ["monitor_id", "received_date"], "left"
    ).fillna(0, ["loose_rows", "matched_rows"])


def count_records_in_scope(pageviews: DataFrame, monitors: DataFrame) -> DataFrame:
    """Count rows per monitor and received date: in total, after the device filter, and then after the path filter.

    Monitors share a few filter substrings, so rows are pre-aggregated by the ``device_text`` and ``skip_text`` they
    contain, with the empty string as a wildcard. Each monitor then joins to its three counts.
    """
    by_device = (
        match_substrings_or_empty(pageviews, "path", monitors, "skip_text")
        .groupBy("received_date", "device_type", "skip_text")
        .agg(F.count("*").alias("rows"), F.count("path").alias("paths"))
    )
    has_device = F.col("device_type").isNotNull()
    counts = materialize(
        match_substrings_or_empty(by_device, "device_type", monitors, "device_text")
        .groupBy("received_date", "device_text", "skip_text")
        .agg(
            F.sum("rows").alias("day_rows"),
            F.sum(F.when(has_device, F.col("rows"))).alias("device_rows"),
            F.sum(F.when(has_device, F.col("paths"))).alias("paths"),
        ),
        "scopes",
    )
    any_path_counts = counts.filter(F.col("skip_text") == "")
    daily_counts = any_path_counts.filter(F.col("device_text") == "").select(
        "received_date", "day_rows"
    )
    device_counts = any_path_counts.select(
        "received_date", "device_text", "device_rows", "paths"
    )
    skipped_counts = counts.select(
        "received_date", "device_text", "skip_text", F.col("paths").alias("skipped")
    )
    path_rows = F.when(F.col("skip_text").isNull(), F.col("device_rows")).otherwise(
        F.col("paths") - zero_if_null("skipped")
    )
    return (
        explode_rows(monitors, present_days(daily_counts), "received_date")
        .join(daily_counts, "received_date")
        .join(device_counts, ["received_date", "device_text"], "left")
        .join(skipped_counts, ["received_date", "device_text", "skip_text"], "left")
        .select(
            "monitor_id",
            "received_date",
            "day_rows",
            "device_rows",
            path_rows.alias("path_rows"),
        )
        .fillna(0, ["device_rows", "path_rows"])
    )


def monitor_near_misses(spark: SparkSession, root: str) -> DataFrame:
    """Count the pageviews each monitor misses only because of case or whitespace, which suggests a renamed tag."""
    lake = Lake(spark, root)
    matched = match_monitors_loosely(
        drop_null_pageview_ids(lake.pageviews), lake.monitors
    )
    return (
        count_per_monitor(
            matched,
            ["received_date", "page_view_id"],
            ["received_date"],
            flags=["strict"],
        )
        .groupBy("monitor_id", "received_date")
        .agg(
            sum_impressions_where(F.col("strict")).alias("strict_ids"),
            F.sum("impressions").alias("loose_ids"),
        )
        .withColumn("missed_ids", F.col("loose_ids") - F.col("strict_ids"))
    )


def monitor_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Compute the shared pageviews and Jaccard similarity of monitor pairs, to identify redundant monitors.

    Pageviews are first aggregated by the set of monitors they match. Only the distinct sets, whose cardinality
    depends on the catalogue rather than on traffic volume, are exploded into pairs.
    """
    lake = Lake(spark, root)
    a = F.col("monitor_a")
    b = F.col("monitor_b")
    shared_count = F.col("shared_ids")
    pairs = (
        match_monitors(drop_null_pageview_ids(lake.pageviews), lake.monitors)
        .groupBy("page_view_id")
        .agg(F.sort_array(F.collect_set("monitor_id")).alias("monitor_ids"))
        .groupBy("monitor_ids")
        .count()
        .select("*", F.posexplode("monitor_ids").alias("place", "monitor_a"))
        .withColumn(
            "monitor_b",
            F.explode(
                F.slice("monitor_ids", F.col("place") + 1, F.size("monitor_ids"))
            ),
        )
        .groupBy(a, b)
        .agg(F.sum("count").alias("shared_ids"))
    )
    set_size = F.max(F.when(a == b, shared_count))
    size_cols = {
        "size_a": set_size.over(Window.partitionBy(a)),
        "size_b": set_size.over(Window.partitionBy(b)),
    }
    jaccard = shared_count / (F.col("size_a") + F.col("size_b") - shared_count)
    return (
        pairs.withColumns(size_cols)
        .filter(a < b)
        .select(a, b, *size_cols, shared_count, jaccard.alias("jaccard"))
    )


def monitor_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """List the experiments and components observed on each platform, with the number of monitors covering each."""
    lake = Lake(spark, root)
    signal_keys = ["platform_id", "kind", "signal_name"]
    observed_signals = (
        _explode_signal_names(explode_platforms(lake.pageviews))
        .groupBy(*signal_keys)
        .agg(
            F.count_distinct("page_view_id").alias("pageviews"),
            F.min("received_date").alias("first_date"),
            F.max("received_date").alias("last_date"),
        )
    )
    monitor_counts = (
        lake.monitors.withColumnsRenamed(
            {"test_text": "test", "component_type": "component"}
        )
        .unpivot("platform_id", list(_SIGNAL_FIELD_PATHS), "kind", "text")
        .groupBy("platform_id", "kind", "text")
        .count()
    )
    # Monitors match experiment names by substring, but component types by equality.
    is_match = (F.col("kind") == "test") | (F.col("signal_name") == F.col("text"))
    return (
        match_substrings_or_empty(
            observed_signals, "signal_name", monitor_counts, "text"
        )
        .join(monitor_counts, ["platform_id", "kind", "text"], "left")
        .groupBy(*observed_signals.columns)
        .agg(zero_if_null(F.sum(F.when(is_match, F.col("count")))).alias("watchers"))
    )


def _explode_signal_names(pageviews: DataFrame) -> DataFrame:
    """Explode each row's distinct experiment names and component types into ``kind`` and ``signal_name``."""
    signal_structs = (
        F.struct(F.lit(kind).alias("kind"), F.array_distinct(field).alias("names"))
        for kind, field in _SIGNAL_FIELD_PATHS.items()
    )
    return (
        pageviews.select("*", F.inline(F.array(*signal_structs)))
        .withColumn("signal_name", F.explode("names"))
        .filter(F.col("signal_name").isNotNull())
    )
