"""Track when each check's daily total first exceeds its threshold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dipwatch.functions.times import SECOND
from dipwatch.operators.checks import explode_thresholds, join_thresholds
from dipwatch.operators.joins import left_join_lookup
from dipwatch.operators.matching import drop_null_pageview_ids, match_monitors
from dipwatch.operators.ranks import build_histogram, get_values_at_ranks
from dipwatch.operators.totals import IMPRESSION_KEYS
from dipwatch.sources.lake import Lake
from dipwatch.sources.scratch import create_scratch_path
from dipwatch.sources.store import Snapshot, Table
from dipwatch.streaming.runner import AVAILABLE_NOW, Pace, merge_stream

# Each arrival has weight 1. A late record with an earlier timestamp also retracts the old arrival with weight -1.
ARRIVALS = Table(
    "arrivals",
    "monitor_id bigint, received_date date, browser_version string, page_view_id string, arrival_us bigint, weight int",
    day="received_date",
)
HISTOGRAM = Table(
    "histogram",
    "monitor_id bigint, received_date date, bucket bigint, held bigint",
    day="received_date",
    summary=True,
)
CROSSINGS = Table(
    "crossings",
    "monitor_id bigint, received_date date, check_no int, expected bigint, total bigint, passed_at timestamp",
)

# Only buckets that contain a threshold crossing are sorted, which avoids sorting a full day of impressions.
_BUCKET_WIDTH = 10 * SECOND
_MONITOR_DAY_KEYS = ["monitor_id", "received_date"]
_MONITOR_IMPRESSION_KEYS = ["monitor_id", *IMPRESSION_KEYS]


def stream_threshold_crossing(
    spark: SparkSession,
    root: str,
    *,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Track when each check's daily total exceeds its threshold, so that low-volume days are detected early.

    ``passed_at`` is null until then, and late data can move it earlier. Each micro-batch applies its deltas to a
    stored histogram of arrival times, then reads only the buckets that contain a threshold crossing.
    """
    lake = Lake(spark, root)

    def merge_batch(tables: Snapshot, batch: DataFrame) -> None:
        arrivals = _get_earliest_arrivals(batch).withColumn("weight", F.lit(1))
        appended = tables.append_unseen(
            ARRIVALS, arrivals, "page_view_id", _compute_arrival_deltas
        )
        if not appended.days:
            return
        buckets = build_histogram(
            appended.rows, _MONITOR_DAY_KEYS, "arrival_us", _BUCKET_WIDTH
        ).unionByName(tables.read(HISTOGRAM, appended.days))
        tables.replace(
            HISTOGRAM,
            buckets.groupBy(*_MONITOR_DAY_KEYS, "bucket").agg(
                F.sum("held").alias("held")
            ),
            appended.days,
        )
        updated = find_threshold_crossings(
            tables.read(ARRIVALS, appended.days),
            tables.read(HISTOGRAM, appended.days),
            lake.monitors,
        )
        unchanged = tables.read(CROSSINGS).filter(
            ~F.col("received_date").cast("string").isin(*appended.days)
        )
        tables.replace(CROSSINGS, unchanged.unionByName(updated))

    matched = match_monitors(
        drop_null_pageview_ids(lake.stream("pageview", pace.files_per_batch)),
        lake.monitors,
    )
    arrival_stream = matched.select(
        *_MONITOR_IMPRESSION_KEYS, F.unix_micros("received_at").alias("arrival_us")
    )
    return merge_stream(
        arrival_stream,
        merge_batch,
        output or create_scratch_path(spark, "crossings"),
        pace,
    ).read(CROSSINGS)


def _get_earliest_arrivals(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy(*_MONITOR_IMPRESSION_KEYS).agg(
        F.min("arrival_us").alias("arrival_us")
    )


def _compute_arrival_deltas(offered: DataFrame, earlier: DataFrame) -> DataFrame:
    """Return arrivals that are new or predate the stored ones, plus retractions (weight -1) for those they replace."""
    joined = left_join_lookup(
        offered,
        _get_earliest_arrivals(earlier).withColumnRenamed("arrival_us", "known_us"),
        _MONITOR_IMPRESSION_KEYS,
    )
    new_or_earlier = joined.filter(
        F.col("known_us").isNull() | (F.col("arrival_us") < F.col("known_us"))
    )
    retraction = F.struct(
        F.col("known_us").alias("arrival_us"), F.lit(-1).alias("weight")
    )
    deltas = new_or_earlier.select(
        *_MONITOR_IMPRESSION_KEYS,
        F.inline(F.array(F.struct("arrival_us", "weight"), retraction))
    )
    return deltas.filter(F.col("arrival_us").isNotNull())


def find_threshold_crossings(
    arrivals: DataFrame, histogram: DataFrame, monitors: DataFrame
) -> DataFrame:
    """Return the arrival time of the first impression above the threshold for each check and day."""

    def get_crossing_ranks(monitor_days: DataFrame) -> DataFrame:
        return explode_thresholds(join_thresholds(monitor_days, monitors)).withColumn(
            "rank", F.col("expected") + 1
        )

    return (
        get_values_at_ranks(
            arrivals,
            _MONITOR_DAY_KEYS,
            "arrival_us",
            _BUCKET_WIDTH,
            get_crossing_ranks,
            histogram,
        )
        .withColumns(
            {"total": F.col("size"), "passed_at": F.timestamp_micros("arrival_us")}
        )
        .select(*CROSSINGS.columns)
    )
