"""Detect inactivity gaps in which a monitor matched no records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dipwatch.functions.times import HOUR, period_index, add_micros, utc_date
from dipwatch.operators.matching import match_monitors
from dipwatch.sources.lake import Lake
from dipwatch.sources.scratch import materialize, create_scratch_path
from dipwatch.sources.store import Snapshot, Table
from dipwatch.streaming.runner import AVAILABLE_NOW, Pace, merge_stream

# Only gaps longer than this are reported.
SILENCE_THRESHOLD = HOUR

ACTIVITY = Table(
    "activity",
    "monitor_id bigint, first_at timestamp, last_at timestamp, active_date date",
    day="active_date",
    summary=True,
)
GAPS = Table("gaps", "monitor_id bigint, silent_from timestamp, silent_until timestamp")


def stream_silence_gaps(
    spark: SparkSession,
    root: str,
    *,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain a table of gaps longer than one hour between a monitor's matching records.

    ``silent_until`` is null for a gap that is still open while other pageviews keep arriving. A reportable gap cannot
    fit within a clock hour, so only the first and last timestamps per monitor and hour are stored, and each
    micro-batch rewrites only the activity partitions it affects.
    """
    lake = Lake(spark, root)
    pageviews = lake.stream("pageview", pace.files_per_batch)
    # Also track all pageviews under a null ``monitor_id``; their latest timestamp is the stream's current time.
    matched = match_monitors(pageviews, lake.monitors).select(
        "monitor_id", "received_at"
    )
    records = matched.unionByName(
        pageviews.select("received_at"), allowMissingColumns=True
    )
    return merge_stream(
        records, _merge_batch, output or create_scratch_path(spark, "silence"), pace
    ).read(GAPS)


def _aggregate_by_hour(intervals: DataFrame) -> DataFrame:
    by_hour = intervals.groupBy(
        "monitor_id",
        utc_date("first_at").alias("active_date"),
        period_index("first_at", SILENCE_THRESHOLD),
    )
    return by_hour.agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    ).select(*ACTIVITY.columns)


def _merge_batch(tables: Snapshot, batch: DataFrame) -> None:
    received_at = F.col("received_at")
    batch_activity = materialize(
        _aggregate_by_hour(
            batch.withColumns({"first_at": received_at, "last_at": received_at})
        ),
        "hours",
    )
    days = ACTIVITY.days_of(batch_activity)
    tables.replace(
        ACTIVITY,
        _aggregate_by_hour(batch_activity.union(tables.read(ACTIVITY, days))),
        days,
    )
    activity = tables.read(ACTIVITY)
    stream_time = activity.agg(F.max("last_at")).scalar()
    resumed_at = F.lead("first_at").over(
        Window.partitionBy("monitor_id").orderBy("first_at")
    )
    gaps = activity.filter(F.col("monitor_id").isNotNull()).select(
        "monitor_id",
        F.col("last_at").alias("silent_from"),
        resumed_at.alias("silent_until"),
    )
    tables.replace(
        GAPS,
        gaps.filter(
            F.coalesce("silent_until", stream_time)
            > add_micros("silent_from", SILENCE_THRESHOLD)
        ),
    )
