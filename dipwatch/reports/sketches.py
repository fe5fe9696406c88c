"""Approximate aggregates for dashboards. Each task shuffles one bounded-size sketch per group instead of raw rows.

These are not used for alerting, since checks compare exact totals.
"""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dipwatch.operators.calendar import days_covered, received_between
from dipwatch.operators.elements import (
    explode_component_views,
    explode_viewed_components,
)
from dipwatch.operators.matching import drop_null_pageview_ids, match_monitors
from dipwatch.sources.lake import Lake
from dipwatch.sources.outputs import gathered, overwrite_days
from dipwatch.sources.scratch import create_scratch_path

# HyperLogLog sketches use 2 ** 14 registers, for a standard error of 0.8%.
_HLL_BITS = 14
# A quantile's relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000
_DELAY_QUANTILES = {"p50_us": 0.5, "p90_us": 0.9, "p99_us": 0.99}
# Sketches that span all days are merged in two stages, so that no single task receives one from every other task.
_MERGE_BUCKETS = 256


def approx_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Estimate each monitor's daily total for days with impressions, without shuffling pageview IDs."""
    lake = Lake(spark, root)
    sketch = F.hll_sketch_agg(F.xxhash64("page_view_id", "browser_version"), _HLL_BITS)
    return (
        match_monitors(drop_null_pageview_ids(lake.pageviews), lake.monitors)
        .groupBy("monitor_id", "received_date")
        .agg(F.hll_sketch_estimate(sketch).alias("estimated_total"))
    )


def approx_reach_rollup(
    spark: SparkSession,
    root: str,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write an HLL sketch of each component's daily browsers to ``reach_sketches``, and estimate reach from that table.

    Pass a date range to add or refresh only those partitions; the estimates still cover every stored day.
    """
    lake = Lake(spark, root)
    pageviews = received_between(lake.pageviews, first_day, last_day)
    sketches = (
        explode_component_views(pageviews.filter(F.col("browser_id").isNotNull()))
        .groupBy("component_type", "received_date")
        .agg(F.hll_sketch_agg("browser_id", _HLL_BITS).alias("browsers"))
    )
    path = f"{output or create_scratch_path(spark, 'reach')}/reach_sketches"
    days = days_covered(lake.pageviews, first_day, last_day)
    return estimate_reach(
        overwrite_days(gathered(sketches, "received_date", summary=True), path, days)
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate each component's distinct browsers per day, per week (starting Monday) and overall."""
    day = F.col("received_date")
    period_starts = {
        "day": day,
        "week": F.trunc(day, "week"),
        "all": F.lit(None).cast("date"),
    }
    return (
        sketches.withColumns(period_starts)
        .unpivot(
            ["component_type", "browsers"], list(period_starts), "grain", "period_start"
        )
        .groupBy("component_type", "grain", "period_start")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("browsers")).alias(
                "estimated_browsers"
            )
        )
    )


def approx_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimate ingestion delay quantiles in microseconds per day and device type, to help schedule the daily run."""
    delay = F.unix_micros("received_at") - F.unix_micros("event_at")
    quantiles = F.percentile_approx(
        delay, list(_DELAY_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    # Clamp to the observed range: the sketch uses doubles, which lose precision on extreme delays (centuries).
    estimates = (
        F.least(F.greatest(quantiles[index], F.min(delay)), F.max(delay)).alias(name)
        for index, name in enumerate(_DELAY_QUANTILES)
    )
    with_event_time = Lake(spark, root).pageviews.filter(F.col("event_at").isNotNull())
    return with_event_time.groupBy("received_date", "device_type").agg(
        F.count("*").alias("records"), *estimates
    )


def approx_frequent_paths(
    spark: SparkSession, root: str, *, share: float = 0.01
) -> DataFrame:
    """Find the paths that account for at least ``share`` of a component's view records, in a single pass.

    The count error is at most ``share / 10`` of the records, so no path below ``0.8 * share`` is reported.
    """
    tolerance = share / 10
    # A frequent-items sketch that tracks n items has a count error below 3 / n of the records.
    max_tracked = math.ceil(3 / tolerance)
    k = math.ceil(1 / (share - 2 * tolerance))
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("path"), F.lit(max_tracked)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(max_tracked)
    )
    top_paths = F.call_function("approx_top_k_estimate", merged_sketch, F.lit(k))
    return (
        explode_viewed_components(
            Lake(spark, root).pageviews.filter(F.col("path").isNotNull())
        )
        .withColumn("lane", F.spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("component_type", "lane")
        .agg(F.count("*").alias("records"), sketch.alias("sketch"))
        .groupBy("component_type")
        .agg(F.sum("records").alias("records"), top_paths.alias("leaders"))
        .select("*", F.inline("leaders").alias("path", "estimated_records"))
        .filter(F.col("estimated_records") >= (share - tolerance) * F.col("records"))
        .select("component_type", "path", "records", "estimated_records")
    )
