"""Impression counts by event date, updated incrementally as late and redelivered records arrive."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dipwatch.functions.times import utc_date
from dipwatch.operators.elements import explode_component_views
from dipwatch.operators.joins import without
from dipwatch.operators.matching import drop_null_pageview_ids
from dipwatch.sources.lake import Lake
from dipwatch.sources.loads import FULL_LOAD, Load
from dipwatch.sources.scratch import create_scratch_path
from dipwatch.sources.store import Snapshot, Store, Table

_GROUP_KEYS = ("event_date", "component_type", "browser_version")
_GROUP_SCHEMA = "event_date date, component_type string, browser_version string"

COUNTED = Table(
    "counted_views",
    f"{_GROUP_SCHEMA}, page_view_id string, last_received_date date",
    day="event_date",
)
EVENT_COUNTS = Table(
    "event_counts",
    f"{_GROUP_SCHEMA}, impressions bigint, last_received_date date",
    day="event_date",
    summary=True,
)


def incremental_counts_merge(
    spark: SparkSession,
    root: str,
    *,
    loads: Sequence[Load] = FULL_LOAD,
    output: str | None = None,
) -> DataFrame:
    """Load pageviews by received date and merge them into impression counts per event date, component and app version.

    There is no cutoff for late data, and pageviews are deduplicated across loads.
    """
    store = Store(spark, output or create_scratch_path(spark, "event-counts"))
    store.commit_loads(merge_views, Lake(spark, root).pageviews, "received_date", loads)
    return store.read(EVENT_COUNTS)


def merge_views(tables: Snapshot, pageviews: DataFrame) -> None:
    """Add previously unseen pageviews to the counts, reading and rewriting only the affected event dates."""
    dedup_keys = [*_GROUP_KEYS, "page_view_id"]
    with_event_date = (
        drop_null_pageview_ids(pageviews)
        .filter(F.col("event_at").isNotNull())
        .withColumn("event_date", utc_date("event_at"))
    )
    views = (
        explode_component_views(with_event_date)
        .groupBy(*dedup_keys)
        .agg(F.max("received_date").alias("last_received_date"))
    )
    append_result = tables.append_unseen(
        COUNTED, views, "page_view_id", partial(without, keys=dedup_keys)
    )
    new_impressions = append_result.rows.select(
        *_GROUP_KEYS, F.lit(1).alias("impressions")
    )
    counts = (
        tables.read(EVENT_COUNTS, append_result.offered_days)
        .unionByName(new_impressions, allowMissingColumns=True)
        .unionByName(
            append_result.offered.select(*_GROUP_KEYS, "last_received_date"),
            allowMissingColumns=True,
        )
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.sum("impressions").alias("impressions"),
            F.max("last_received_date").alias("last_received_date"),
        )
    )
    tables.replace(EVENT_COUNTS, counts, append_result.offered_days)
