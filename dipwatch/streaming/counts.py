"""Running distinct impression counts, deduplicated across micro-batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dipwatch.functions.checks import failed_checks
from dipwatch.functions.times import HOUR, MINUTE, period_index, utc_date
from dipwatch.operators.checks import join_thresholds
from dipwatch.operators.elements import explode_component_views
from dipwatch.operators.matching import drop_null_pageview_ids, match_monitors
from dipwatch.operators.packing import pack_bitmaps, count_from_bitmaps, unseen
from dipwatch.operators.totals import IMPRESSION_KEYS
from dipwatch.sources.lake import Lake
from dipwatch.sources.schemas import PAGEVIEW_FULL_SCHEMA
from dipwatch.sources.scratch import create_scratch_path
from dipwatch.sources.store import Days, Snapshot, Table
from dipwatch.streaming.runner import AVAILABLE_NOW, Pace, merge_stream, side_table

_PACKED_PAGEVIEW_FIELDS = "page_view_id string, word bigint, bits bigint"

SEEN_BY_MONITOR = Table(
    "seen_by_monitor",
    f"received_date date, browser_version string, {_PACKED_PAGEVIEW_FIELDS}",
    day="received_date",
)
DAILY_TOTALS = Table(
    "daily_totals",
    "monitor_id bigint, received_date date, total bigint, failed_checks bigint",
)

SEEN_BY_PERIOD = Table(
    "seen_by_period",
    f"period_date date, component_type string, {_PACKED_PAGEVIEW_FIELDS}",
    day="period_date",
)
PERIOD_COUNTS = Table(
    "period_counts",
    "period_start timestamp, component_type string, impressions bigint, period_date date",
    day="period_date",
    summary=True,
)

# Sliding window settings, and the clock skew allowed between device and collector for a record to count as on time.
WINDOW_DURATION = HOUR
SLIDE_DURATION = 15 * MINUTE
MAX_LAG = 2 * HOUR
MAX_LEAD = 5 * MINUTE


def _deduplicate_and_count(
    tables: Snapshot,
    state_table: Table,
    df: DataFrame,
    index_col: str,
    keys: Sequence[str],
) -> tuple[DataFrame, Days]:
    """Record new pageviews in ``state_table`` and return their partial ``impressions`` counts and partition dates."""
    bitmaps = pack_bitmaps(
        df,
        index_col,
        [name for name in state_table.columns if name not in ("word", "bits")],
    )
    appended = tables.append_unseen(state_table, bitmaps, "page_view_id", unseen)
    return count_from_bitmaps(appended.rows, index_col, keys), appended.days


def stream_daily_totals(
    spark: SparkSession,
    root: str,
    *,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each monitor's daily total and failed check count from the pageview stream."""
    lake = Lake(spark, root)

    def merge_batch(tables: Snapshot, batch: DataFrame) -> None:
        deltas, _ = _deduplicate_and_count(
            tables, SEEN_BY_MONITOR, batch, "monitor_id", ["received_date"]
        )
        totals = (
            deltas.withColumnRenamed("impressions", "total")
            .unionByName(tables.read(DAILY_TOTALS).drop("failed_checks"))
            .groupBy("monitor_id", "received_date")
            .agg(F.sum("total").alias("total"))
        )
        failed_count = failed_checks(F.col("total"), "thresholds")
        tables.replace(
            DAILY_TOTALS,
            join_thresholds(totals, lake.monitors).withColumn(
                "failed_checks", failed_count
            ),
        )

    matched = match_monitors(
        drop_null_pageview_ids(lake.stream("pageview", pace.files_per_batch)),
        lake.monitors,
    )
    store = merge_stream(
        matched.select("monitor_id", *IMPRESSION_KEYS),
        merge_batch,
        output or create_scratch_path(spark, "totals"),
        pace,
    )
    return store.read(DAILY_TOTALS)


def stream_sliding_impressions(
    spark: SparkSession,
    root: str,
    *,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain impression counts per component over one-hour event-time windows that slide every 15 minutes.

    Records whose event time is null or too far from ``received_at`` are routed to ``untimely_records``.
    """
    output = output or create_scratch_path(spark, "periods")
    pageviews = Lake(spark, root).stream(
        "pageview", pace.files_per_batch, PAGEVIEW_FULL_SCHEMA
    )
    lag_us = F.unix_micros("received_at") - F.unix_micros("event_at")
    is_on_time = F.col("event_at").isNotNull() & lag_us.between(-MAX_LEAD, MAX_LAG)
    views = explode_component_views(
        drop_null_pageview_ids(pageviews).filter(is_on_time)
    ).select("page_view_id", "component_type", "event_at")
    with side_table(pageviews.filter(~is_on_time), f"{output}/untimely_records", pace):
        store = merge_stream(views, _merge_window_counts, output, pace)
    return store.read(PERIOD_COUNTS).drop("period_date")


def _merge_window_counts(tables: Snapshot, batch: DataFrame) -> None:
    last_index = period_index("event_at", SLIDE_DURATION)
    window_start = F.timestamp_micros(F.col("period") * SLIDE_DURATION)
    window_indices = F.sequence(
        last_index - (WINDOW_DURATION // SLIDE_DURATION - 1), last_index
    )
    views = batch.withColumn("period", F.explode(window_indices)).withColumn(
        "period_date", utc_date(window_start)
    )
    deltas, days = _deduplicate_and_count(
        tables, SEEN_BY_PERIOD, views, "period", ["period_date", "component_type"]
    )
    counts = (
        deltas.select(
            window_start.alias("period_start"),
            "component_type",
            "impressions",
            "period_date",
        )
        .unionByName(tables.read(PERIOD_COUNTS, days))
        .groupBy("period_date", "period_start", "component_type")
        .agg(F.sum("impressions").alias("impressions"))
    )
    tables.replace(PERIOD_COUNTS, counts, days)
