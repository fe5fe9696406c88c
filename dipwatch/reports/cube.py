"""Exact distinct counts with subtotals.

Distinct counts are not additive, so a naive cube shuffles every view once for each of eight grouping sets and two
measures. However, nearly every member (a pageview or browser id) belongs to a single segment (device type and
country), which makes its counts additive: it counts once on each of its days, and once where days are rolled up.
Single-segment members are therefore pre-aggregated, and only multi-segment members go through the cube by id.
"""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dipwatch.functions.numbers import zero_if_null
from dipwatch.operators.elements import explode_component_views
from dipwatch.sources.lake import Lake

_SEGMENT_COLUMNS = ("device_type", "country_code")
_DIMENSIONS = ("received_date", *_SEGMENT_COLUMNS)
_MEASURES = {"impressions": "page_view_id", "browsers": "browser_id"}


def impressions_cube(spark: SparkSession, root: str) -> DataFrame:
    """Count each component's distinct pageviews and browsers for every combination of day, device type and country.

    ``rolled_up`` is a grouping bitmask (day = 4, device type = 2, country = 1) that distinguishes subtotals from
    nulls in the data.
    """
    grouping_sets = [
        ["component_type", "measure", "roamer", *dimensions]
        for size in range(len(_DIMENSIONS) + 1)
        for dimensions in combinations(_DIMENSIONS, size)
    ]
    day_rolled_up, device_rolled_up, country_rolled_up = (
        F.grouping(name).cast("int") for name in _DIMENSIONS
    )
    member_count = (
        F.when(F.col("roamer").isNotNull(), 1)
        .when(day_rolled_up == 1, F.sum("arrived"))
        .otherwise(F.sum("present"))
    )
    measures = (
        zero_if_null(F.sum(F.when(F.col("measure") == index, F.col("members")))).alias(
            name
        )
        for index, name in enumerate(_MEASURES)
    )
    return (
        _count_by_cell(explode_component_views(Lake(spark, root).pageviews))
        .groupingSets(grouping_sets, *grouping_sets[-1])
        .agg(
            (4 * day_rolled_up + 2 * device_rolled_up + country_rolled_up).alias(
                "rolled_up"
            ),
            member_count.alias("members"),
        )
        .groupBy("component_type", "rolled_up", *_DIMENSIONS)
        .agg(*measures)
    )


def _count_by_cell(views: DataFrame) -> DataFrame:
    """Pre-aggregate members per ``measure`` at the cube's finest grain.

    ``present`` counts a cell's members and ``arrived`` those first seen that day. Multi-segment members get their
    own rows, with their id in ``roamer``.
    """
    ids = F.array(*(F.col(name).cast("string") for name in _MEASURES.values()))
    cells = views.select(
        "component_type", *_DIMENSIONS, F.posexplode(ids).alias("measure", "member")
    ).distinct()
    # Skew is bounded: even a high-volume member has at most one row per cube cell.
    member_window = Window.partitionBy("member", "component_type", "measure").orderBy(
        *_SEGMENT_COLUMNS, "received_date"
    )
    unbounded_window = member_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    same_device, same_country = (
        F.first(name)
        .over(unbounded_window)
        .eqNullSafe(F.last(name).over(unbounded_window))
        for name in _SEGMENT_COLUMNS
    )
    is_first_day = F.col("received_date") == F.min("received_date").over(
        unbounded_window
    )
    return (
        cells.withColumns(
            {
                "roamer": F.when(~(same_device & same_country), F.col("member")),
                "is_first": is_first_day,
            }
        )
        .groupBy("component_type", "measure", "roamer", *_DIMENSIONS)
        .agg(
            F.count("member").alias("present"),
            F.count(F.when(F.col("is_first"), F.col("member"))).alias("arrived"),
        )
    )
