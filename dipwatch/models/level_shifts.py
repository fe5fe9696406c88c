"""Change point detection for a component's daily impressions, using binary segmentation.

A segment's cost is its sum of squared deviations from the mean. Each segment is split where the gain (the cost
reduction) is largest, provided it exceeds a fixed fraction of the whole series' cost. Because that threshold is
constant, split order doesn't matter, and each iteration splits all segments at once.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dipwatch.functions.numbers import exact_ratio, zero_if_null, to_wide_decimal
from dipwatch.functions.series import from_moments, collect_series
from dipwatch.operators.calendar import present_days
from dipwatch.operators.elements import explode_component_views
from dipwatch.sources.lake import Lake

MIN_SEGMENT_LENGTH = 2


def level_shift_segments(
    spark: SparkSession, root: str, *, parts: int = 20
) -> DataFrame:
    """Split each component's daily impressions into segments with a stable mean.

    A split's gain must exceed ``1 / parts`` of the total cost. Days with no pageviews are skipped.
    """
    pageviews = Lake(spark, root).pageviews
    series_df = (
        explode_component_views(pageviews)
        .groupBy("component_type", "received_date")
        .agg(F.count_distinct("page_view_id").alias("impressions"))
        .groupBy("component_type")
        .agg(
            F.map_from_entries(collect_series("received_date", "impressions")).alias(
                "by_day"
            )
        )
        .withColumn("days", present_days(pageviews))
        .withColumn(
            "values",
            F.transform(
                "days", lambda day: zero_if_null(F.try_element_at("by_day", day))
            ),
        )
    )
    start, end = F.col("start"), F.col("end")
    return segment(series_df, parts).select(
        "component_type",
        F.get("days", start).alias("first_date"),
        F.get("days", end - 1).alias("last_date"),
        (end - start).cast("bigint").alias("dates"),
        (_range_sum(start, end) / (end - start)).alias("mean_impressions"),
    )


def segment(series_df: DataFrame, parts: int) -> DataFrame:
    """Return one row per segment of ``values``, with indices ``start`` (inclusive) and ``end`` (exclusive)."""
    values = F.col("values")
    size = F.array_size("values")
    zero = F.array(F.lit(0).cast("bigint"))
    prefix_sums = F.aggregate(
        values, zero, lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x)
    )
    gain_threshold = from_moments(
        values, lambda _, scatter: exact_ratio(scatter, size * parts)
    )

    def split_segments(bounds: Column, _: Column) -> Column:
        best_splits = F.transform(
            bounds, lambda start, index: _best_split(start, F.get(bounds, index + 1))
        )
        return F.sort_array(
            F.concat(
                bounds,
                F.filter(best_splits, lambda split: split["saving"] > F.col("bar"))[
                    "place"
                ],
            )
        )

    # The gains sum to at most the total cost, so there are fewer than ``parts`` splits.
    bounds = F.aggregate(
        F.sequence(F.lit(1), F.lit(parts)), F.array(F.lit(0), size), split_segments
    )
    # The generator stops Spark from inlining these expressions into the lambdas and recomputing them for every split.
    precomputed = F.inline(
        F.array(F.struct(prefix_sums.alias("sums"), gain_threshold.alias("bar")))
    )
    return (
        series_df.select("*", precomputed)
        .withColumn("bounds", bounds)
        .select("*", F.posexplode("bounds").alias("place", "start"))
        .withColumn("end", F.get("bounds", F.col("place") + 1))
        .filter(F.col("end").isNotNull())
    )


def _range_sum(start: Column, end: Column) -> Column:
    return F.get("sums", end) - F.get("sums", start)


def _best_split(start: Column, end: Column) -> Column:
    """Return the index (``place``) and gain (``saving``) of the best split, or null if the segment is too short.

    Ties go to the earliest index.
    """

    def score_split(index: Column) -> Column:
        left_size = to_wide_decimal(index - start)
        right_size = to_wide_decimal(end - index)
        imbalance = (
            _range_sum(start, index) * right_size - _range_sum(index, end) * left_size
        )
        gain = exact_ratio(
            imbalance * imbalance, left_size * right_size * (left_size + right_size)
        )
        return F.struct(
            gain.alias("saving"), (-index).alias("earliness"), index.alias("place")
        )

    first_index = start + MIN_SEGMENT_LENGTH
    last_index = end - MIN_SEGMENT_LENGTH
    return F.when(
        first_index <= last_index,
        F.array_max(F.transform(F.sequence(first_index, last_index), score_split)),
    )
