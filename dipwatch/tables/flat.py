"""Flatten nested pageview arrays into tables for tools that don't support array columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dipwatch.sources.lake import Lake

_PAGEVIEW_COLUMNS = ("page_view_id", "received_date", "browser_version", "device_type")


def flatten(pageviews: DataFrame, array_column: str, **fields: str) -> DataFrame:
    """Explode an array into one row per element, including nulls, with its 1-based position and the given fields."""
    return pageviews.select(
        *_PAGEVIEW_COLUMNS, F.posexplode(array_column).alias("place", "element")
    ).select(
        *_PAGEVIEW_COLUMNS,
        (F.col("place") + 1).alias("element_no"),
        *(F.col(f"element.{field}").alias(name) for name, field in fields.items()),
    )


def flatten_ab_tests(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per A/B test exposure in each pageview record."""
    pageviews = Lake(spark, root).full_pageviews
    return flatten(
        pageviews,
        "ab_tests",
        test_name="name",
        variant="variant",
        completed="completed",
    )


def flatten_component_events(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per component event in each pageview record."""
    return flatten(
        Lake(spark, root).full_pageviews,
        "component_events",
        component_type="component.type",
        component_id="component.id",
        component_action="action",
    )
