"""Compact duplicate and redelivered records into one current row per pageview."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dipwatch.functions.pageviews import viewed_types
from dipwatch.functions.times import utc_date
from dipwatch.operators.matching import drop_null_pageview_ids
from dipwatch.sources.lake import Lake
from dipwatch.sources.loads import FULL_LOAD, Load
from dipwatch.sources.scratch import create_scratch_path
from dipwatch.sources.store import Snapshot, Store, Table

LATEST_RECORDS = Table(
    "latest_records",
    """page_view_id string, received_at timestamp, browser_version string, path string,
    first_received_at timestamp, viewed_types array<string>, first_date date""",
    day="first_date",
)

# Columns selected together from a pageview's latest record, listed in tie-breaking order.
_RECORD_COLUMNS = ("received_at", "browser_version", "path")


def pageview_latest_records(
    spark: SparkSession,
    root: str,
    *,
    loads: Sequence[Load] = FULL_LOAD,
    output: str | None = None
) -> DataFrame:
    """Load pageviews by received date and upsert each one's latest record and all of its viewed component types.

    Loads are idempotent and can be applied in any order.
    """
    store = Store(spark, output or create_scratch_path(spark, "latest"))
    store.commit_loads(
        merge_records, Lake(spark, root).pageviews, "received_date", loads
    )
    return store.read(LATEST_RECORDS).drop("first_date")


def merge_records(tables: Snapshot, pageviews: DataFrame) -> None:
    """Upsert a batch of pageview records into ``LATEST_RECORDS``."""
    records = drop_null_pageview_ids(pageviews).select(
        "page_view_id",
        *_RECORD_COLUMNS,
        F.col("received_at").alias("first_received_at"),
        viewed_types().alias("viewed_types")
    )
    tables.upsert(LATEST_RECORDS, records, "page_view_id", _combine)


def _combine(records: DataFrame) -> DataFrame:
    return (
        records.withColumn("viewed_type", F.explode_outer("viewed_types"))
        .groupBy("page_view_id")
        .agg(
            F.max(F.struct(*_RECORD_COLUMNS)).alias("latest"),
            F.min("first_received_at").alias("first_received_at"),
            F.sort_array(F.collect_set("viewed_type")).alias("viewed_types"),
        )
        .select("*", "latest.*", utc_date("first_received_at").alias("first_date"))
    )
