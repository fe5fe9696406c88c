"""Explode pageview array columns into rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dipwatch.functions.numbers import zero_if_null
from dipwatch.functions.pageviews import VIEW, event_pairs
from dipwatch.settings import PLATFORMS


def explode_signals(pageviews: DataFrame) -> DataFrame:
    """Explode ``ab_tests`` and ``component_events`` into one row per element, in a single scan.

    A/B test rows populate ``test_name`` and ``completed``, and component event rows populate ``event_type`` and
    ``action``; the other two columns are null. Indexing the arrays by position supports codegen, whereas
    higher-order functions are interpreted and about twice as slow.
    """
    num_tests = zero_if_null(F.array_size("ab_tests"))
    placeholders = F.array_repeat(
        F.lit(True), num_tests + zero_if_null(F.array_size("component_events"))
    )
    test = F.get("ab_tests", F.col("place"))
    event = F.get("component_events", F.col("place") - num_tests)
    return pageviews.select(
        "*", F.posexplode(placeholders).alias("place", "filler")
    ).select(
        *(
            name
            for name in pageviews.columns
            if name not in ("ab_tests", "component_events")
        ),
        test["name"].alias("test_name"),
        test["completed"].alias("completed"),
        event["component"]["type"].alias("event_type"),
        event["action"].alias("action"),
    )


def explode_component_views(pageviews: DataFrame) -> DataFrame:
    """Return one row per view event, with its ``component_type``. Keeps duplicates; intended for distinct counts."""
    event = F.col("event")
    return (
        pageviews.withColumn("event", F.explode("component_events"))
        .filter((event["action"] == VIEW) & event["component"]["type"].isNotNull())
        .withColumn("component_type", event["component"]["type"])
        .drop("event", "component_events")
    )


def explode_viewed_components(pageviews: DataFrame) -> DataFrame:
    """Explode each pageview row into one row per distinct ``component_type`` viewed."""
    events = pageviews.select("*", F.inline(F.array_distinct(event_pairs())))
    return events.filter(
        (F.col("action") == VIEW) & F.col("component_type").isNotNull()
    ).drop("action")


def explode_platforms(df: DataFrame) -> DataFrame:
    """Emit each row once per ``platform_id`` whose uppercase name appears in ``device_type``: none, one or both."""
    platform_matches = (
        F.when(F.col("device_type").contains(platform.upper()), platform)
        for platform in PLATFORMS
    )
    return df.withColumn("platform_id", F.explode(F.array(*platform_matches))).filter(
        F.col("platform_id").isNotNull()
    )
