"""Attribution of each monitor's drop in impressions compared with the same weekday a week earlier."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dipwatch.operators.calendar import DAYS_PER_WEEK
from dipwatch.operators.matching import match_monitors
from dipwatch.operators.totals import sum_impressions_where
from dipwatch.settings import TRAFFIC_DIMENSIONS, yesterday
from dipwatch.sources.lake import Lake
from dipwatch.sources.scratch import materialize


def compute_weekly_loss(lake: Lake, day: date, *keys: str) -> DataFrame:
    """Count distinct pageviews per monitor and ``keys`` on ``day`` and a week earlier, with the drop as ``loss``."""
    is_current_day = F.col("received_date") == day
    return (
        match_monitors(
            lake.pageviews_on(day - timedelta(days=DAYS_PER_WEEK), day), lake.monitors
        )
        .groupBy("monitor_id", "received_date", *keys)
        .agg(F.count_distinct("page_view_id").alias("impressions"))
        .groupBy("monitor_id", *keys)
        .agg(
            sum_impressions_where(~is_current_day).alias("impressions_before"),
            sum_impressions_where(is_current_day).alias("impressions_now"),
        )
        .withColumn("loss", F.col("impressions_before") - F.col("impressions_now"))
    )


def drop_attribution_by_version(
    spark: SparkSession, root: str, *, day: date | None = None
) -> DataFrame:
    """Break down each monitor's week-over-week change by app version and rank the versions, largest loss first."""
    monitor_window = Window.partitionBy("monitor_id")
    positive_loss = F.when(F.col("loss") > 0, F.col("loss"))
    return compute_weekly_loss(
        Lake(spark, root), day or yesterday(), "browser_version"
    ).withColumns(
        {
            "loss_share": positive_loss / F.sum(positive_loss).over(monitor_window),
            "loss_rank": F.row_number().over(
                monitor_window.orderBy(F.desc("loss"), "browser_version")
            ),
        }
    )


def drop_drilldown(
    spark: SparkSession, root: str, *, day: date | None = None, slices: int = 5
) -> DataFrame:
    """Attribute each monitor's week-over-week drop to its top traffic slices: a version, country or device type.

    Each round greedily selects the slice with the largest loss and excludes its traffic to avoid double counting.
    All monitors are processed together in each round; a monitor drops out once no remaining slice shows a loss.
    """
    cells = compute_weekly_loss(
        Lake(spark, root), day or yesterday(), *TRAFFIC_DIMENSIONS
    ).filter(F.col("loss") != 0)
    cells = materialize(
        cells.select("monitor_id", *TRAFFIC_DIMENSIONS, "loss"), "cells"
    )
    selected_slices = []
    for round_no in range(1, slices + 1):
        selected_slices.append(
            materialize(
                _find_worst_slices(cells).withColumn("round_no", F.lit(round_no)),
                "picks",
            )
        )
        cells = _exclude_slice(cells, selected_slices[-1])
    return reduce(DataFrame.union, selected_slices).select(
        "monitor_id", "round_no", "dimension_name", "slice_value", "loss"
    )


def _find_worst_slices(cells: DataFrame) -> DataFrame:
    rank_window = Window.partitionBy("monitor_id").orderBy(
        F.desc("loss"), "dimension_name", "slice_value"
    )
    return (
        cells.unpivot(
            ["monitor_id", "loss"],
            list(TRAFFIC_DIMENSIONS),
            "dimension_name",
            "slice_value",
        )
        .groupBy("monitor_id", "dimension_name", "slice_value")
        .agg(F.sum("loss").alias("loss"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter((F.col("place") == 1) & (F.col("loss") > 0))
    )


def _exclude_slice(cells: DataFrame, selected_slice: DataFrame) -> DataFrame:
    dimension_value = F.coalesce(
        *(
            F.when(selected_slice["dimension_name"] == name, cells[name])
            for name in TRAFFIC_DIMENSIONS
        )
    )
    join_condition = [
        cells["monitor_id"] == selected_slice["monitor_id"],
        dimension_value.eqNullSafe(selected_slice["slice_value"]),
    ]
    return cells.join(selected_slice, join_condition, "left_anti")
