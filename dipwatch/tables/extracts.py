"""Extracts for auditing and testing monitors: impression-level detail, CSV result files and a pageview sample."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dipwatch.operators.calendar import days_covered, received_between
from dipwatch.operators.elements import explode_component_views
from dipwatch.operators.matching import (
    drop_null_pageview_ids,
    match_monitors,
    get_matching_records,
)
from dipwatch.operators.totals import (
    IMPRESSION_KEYS,
    count_by_version,
    count_per_monitor,
    with_total,
)
from dipwatch.sources.csv_files import read_csv_days, write_csv_days
from dipwatch.sources.lake import Lake
from dipwatch.sources.outputs import gathered, overwrite_days, overwrite_table
from dipwatch.sources.scratch import create_scratch_path

RESULT_FILES_SCHEMA = "received_date date, component_type string, browser_version string, impressions bigint"


def monitor_impression_extract(
    spark: SparkSession,
    root: str,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write each monitor's individual impressions to the day-partitioned ``impressions`` table and return them.

    A monitor's daily row count equals the total used by its checks.
    """
    lake = Lake(spark, root)
    impressions = (
        get_matching_records(
            drop_null_pageview_ids(
                received_between(lake.pageviews, first_day, last_day)
            ),
            lake.monitors,
        )
        .groupBy("monitor_id", *IMPRESSION_KEYS)
        .agg(
            F.count("*").alias("records"),
            F.min("received_at").alias("first_received_at"),
        )
    )
    path = f"{output or create_scratch_path(spark, 'extract')}/impressions"
    days = days_covered(lake.pageviews, first_day, last_day)
    table = overwrite_days(gathered(impressions, "received_date"), path, days)
    return received_between(table, first_day, last_day)


def counts_result_files(
    spark: SparkSession,
    root: str,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write daily impression counts per component and app version to ``result_files`` as CSV and read them back."""
    pageviews = Lake(spark, root).pageviews
    path = f"{output or create_scratch_path(spark, 'csv')}/result_files"
    views = explode_component_views(received_between(pageviews, first_day, last_day))
    counts = count_by_version(views, "received_date", "component_type")
    write_csv_days(
        counts, path, "received_date", days_covered(pageviews, first_day, last_day)
    )
    return received_between(
        read_csv_days(spark, path, RESULT_FILES_SCHEMA), first_day, last_day
    )


def sampled_monitor_preview(
    spark: SparkSession, root: str, *, one_in: int = 10, output: str | None = None
) -> DataFrame:
    """Write a deterministic sample of pageviews to ``sample/`` and estimate each monitor's overall total from it.

    Pageviews are sampled by ID hash, so every run selects the same pageviews along with all of their records.
    """
    lake = Lake(spark, root)
    sample_root = f"{output or create_scratch_path(spark, 'sample')}/sample"
    is_sampled = F.pmod(F.xxhash64("page_view_id"), F.lit(one_in)) == 0
    overwrite_table(
        drop_null_pageview_ids(lake.full_pageviews).filter(is_sampled),
        f"{sample_root}/pageview.parquet",
    )
    return estimate_totals(Lake(spark, sample_root).pageviews, lake.monitors, one_in)


def estimate_totals(sample: DataFrame, monitors: DataFrame, one_in: int) -> DataFrame:
    """Return each monitor's ``estimated_total`` across all days. Useful for testing draft rules on a stored sample."""
    totals = with_total(
        monitors,
        count_per_monitor(match_monitors(sample, monitors), IMPRESSION_KEYS, []),
        "monitor_id",
    )
    return totals.select(
        "monitor_id", (F.col("total") * one_in).alias("estimated_total")
    )
