"""Detect new app versions in the pageview stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dipwatch.functions.pageviews import has_epic_view
from dipwatch.operators.elements import explode_platforms
from dipwatch.sources.lake import Lake
from dipwatch.sources.scratch import create_scratch_path
from dipwatch.sources.store import Snapshot, Table
from dipwatch.streaming.runner import AVAILABLE_NOW, Pace, merge_stream

_VERSION_KEYS = ["platform_id", "browser_version"]

VERSIONS = Table(
    "versions",
    """platform_id string, browser_version string, first_seen_at timestamp, first_epic_at timestamp,
    records bigint, release_state string""",
)


def stream_new_versions(
    spark: SparkSession,
    root: str,
    *,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Track when each app version first appears on a platform, and when it first shows the epic component.

    A version is 'unlisted' if it has no matching release, 'early' if seen before its release, otherwise 'released'.
    """
    lake = Lake(spark, root)

    def upsert_versions(tables: Snapshot, updates: DataFrame) -> None:
        # Updates are cumulative aggregates over the whole stream: timestamps only decrease and counts only increase.
        versions = (
            updates.unionByName(tables.read(VERSIONS).drop("release_state"))
            .groupBy(*_VERSION_KEYS)
            .agg(
                F.min("first_seen_at").alias("first_seen_at"),
                F.min("first_epic_at").alias("first_epic_at"),
                F.max("records").alias("records"),
            )
        )
        tables.replace(VERSIONS, _with_release_state(versions, lake.releases))

    pageviews = lake.stream("pageview", pace.files_per_batch).filter(
        F.col("browser_version").isNotNull()
    )
    version_stats = (
        explode_platforms(pageviews)
        .groupBy(*_VERSION_KEYS)
        .agg(
            F.min("received_at").alias("first_seen_at"),
            F.min(F.when(has_epic_view(), F.col("received_at"))).alias("first_epic_at"),
            F.count("*").alias("records"),
        )
    )
    return merge_stream(
        version_stats,
        upsert_versions,
        output or create_scratch_path(spark, "versions"),
        pace,
        "update",
    ).read(VERSIONS)


def _with_release_state(versions: DataFrame, releases: DataFrame) -> DataFrame:
    released_at = F.col("released_at")
    state = (
        F.when(released_at.isNull(), "unlisted")
        .when(F.col("first_seen_at") < released_at, "early")
        .otherwise("released")
    )
    first_releases = releases.groupBy(*_VERSION_KEYS).agg(
        F.min(released_at).alias("released_at")
    )
    return versions.join(first_releases, _VERSION_KEYS, "left").withColumn(
        "release_state", state
    )
