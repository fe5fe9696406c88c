"""Impression counts and daily totals.

A daily total is the sum of the distinct pageview counts per app version, so a pageview seen under two
versions counts twice. Distinct counts deduplicate map-side and then shuffle on the pageview id as well as
the grouping keys, so neither a high-traffic version nor a heavily duplicated id causes skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dipwatch.functions.numbers import zero_if_null
from dipwatch.operators.calendar import all_days, explode_rows
from dipwatch.operators.matching import drop_null_pageview_ids, match_monitors
from dipwatch.operators.packing import pack_bitmaps, count_from_bitmaps, unpack_bitmaps
from dipwatch.operators.substrings import match_substrings

# The columns that uniquely identify an impression for a monitor.
IMPRESSION_KEYS = ("received_date", "browser_version", "page_view_id")


def count_by_version(df: DataFrame, *keys: str) -> DataFrame:
    """Count distinct pageviews as ``impressions`` per ``keys`` and app version; 0 where all ids are null."""
    return df.groupBy(*keys, "browser_version").agg(
        F.count_distinct("page_view_id").alias("impressions")
    )


def distinct_per_monitor(matched: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct combinations of ``monitor_id`` and ``columns``, packing monitor ids to reduce the shuffle."""
    return unpack_bitmaps(pack_bitmaps(matched, "monitor_id", columns), "monitor_id")


def count_per_monitor(
    matched: DataFrame,
    distinct_cols: Sequence[str],
    keys: Sequence[str],
    flags: Sequence[str] = (),
) -> DataFrame:
    """Return partial counts of ``impressions`` per ``monitor_id``, keys and flags, for the caller to sum.

    An impression is a distinct combination of ``distinct_cols``, which must include the keys. A flag is true for
    an impression if it is true for any of its rows.
    """
    return count_from_bitmaps(
        pack_bitmaps(matched, "monitor_id", distinct_cols, flags),
        "monitor_id",
        keys,
        flags,
    )


def sum_impressions_where(condition: Column) -> Column:
    """Return an aggregate expression that sums the partial counts where ``condition`` is true."""
    return zero_if_null(F.sum(F.when(condition, F.col("impressions"))))


def with_total(monitors: DataFrame, counts: DataFrame, *keys: str) -> DataFrame:
    """Add each monitor's ``total`` of its per-version counts. It defaults to 0, so missing data triggers an alert."""
    totals = counts.groupBy(*keys).agg(F.sum("impressions").alias("total"))
    return monitors.join(totals, list(keys), "left").withColumn(
        "total", zero_if_null("total")
    )


def count_device_records(
    pageviews: DataFrame, monitors: DataFrame, *keys: str
) -> DataFrame:
    """Return partial counts of all ``records`` on each monitor's devices, per ``keys``, for the caller to sum."""
    device_counts = pageviews.groupBy(*keys, "device_type").agg(
        F.count("*").alias("records")
    )
    monitor_counts = match_substrings(
        device_counts, "device_type", monitors, "device_text"
    ).join(monitors, "device_text")
    return monitor_counts.select("monitor_id", *keys, "records")


def compute_daily_counts(
    pageviews: DataFrame, monitors: DataFrame, days: Column, *keys: str
) -> DataFrame:
    """Return partial counts of ``impressions`` per ``monitor_id``, ``check_date`` and keys, for the caller to sum.

    Every monitor also gets a count of 0, with null keys, on each date in the array ``days``.
    """
    counts = count_per_monitor(
        match_monitors(drop_null_pageview_ids(pageviews), monitors),
        IMPRESSION_KEYS,
        ["received_date", *keys],
    )
    zero_counts = explode_rows(
        monitors.select("monitor_id", F.lit(0).alias("impressions")), days, "check_date"
    )
    return counts.withColumnRenamed("received_date", "check_date").unionByName(
        zero_counts, allowMissingColumns=True
    )


def compute_daily_totals(
    pageviews: DataFrame, monitors: DataFrame, days: Column | None = None
) -> DataFrame:
    """Return the ``total`` for every ``monitor_id`` and ``check_date``, with 0 where nothing matched.

    ``days`` must include every received date of the pageviews; it defaults to their full date range.
    """
    counts = compute_daily_counts(
        pageviews, monitors, all_days(pageviews) if days is None else days
    )
    return counts.groupBy("monitor_id", "check_date").agg(
        F.sum("impressions").alias("total")
    )
