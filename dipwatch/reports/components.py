"""Audience reach and engagement funnels per component."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dipwatch.functions.pageviews import CLICK, INSERT, VIEW, event_pair, event_pairs
from dipwatch.operators.calendar import DAYS_PER_WEEK, all_days, explode_rows
from dipwatch.operators.elements import explode_component_views
from dipwatch.operators.matching import drop_null_pageview_ids
from dipwatch.sources.lake import Lake
from dipwatch.sources.scratch import materialize


def component_action_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Count the pageviews reaching each stage of a component's ordered funnel: insertion, view, click.

    Few views after insertions suggest a rendering bug; views without an insertion suggest a tracking bug.
    """
    component_type = F.col("component_type")
    events = F.col("events")

    def find_first_position(action: str, after: str | None = None) -> Column:
        """Return the position of the component type's first ``action`` (past column ``after``, if given), or null."""
        remaining_events = (
            F.slice(events, F.col(after) + 1, F.array_size(events)) if after else events
        )
        position = F.array_position(
            remaining_events, event_pair(component_type, F.lit(action))
        ).cast("int")
        return F.nullifzero(position) + (F.col(after) if after else 0)

    stages = {
        "inserted": F.col("insertion").isNotNull(),
        "viewed": F.col("view").isNotNull(),
        "clicked": find_first_position(CLICK, after="view").isNotNull(),
        "viewed_uninserted": find_first_position(VIEW)
        <= F.coalesce("insertion", F.array_size(events)),
    }
    return (
        drop_null_pageview_ids(Lake(spark, root).pageviews)
        .withColumn("events", event_pairs())
        .withColumn(
            "component_type", F.explode(F.array_distinct(events["component_type"]))
        )
        .filter(component_type.isNotNull())
        .withColumn("insertion", find_first_position(INSERT))
        .withColumn("view", find_first_position(VIEW, after="insertion"))
        .groupBy("received_date", "component_type", "page_view_id")
        .agg(*(F.bool_or(reached).alias(stage) for stage, reached in stages.items()))
        .groupBy("received_date", "component_type")
        .agg(*(F.count_if(stage).alias(stage) for stage in stages))
    )


def rolling_weekly_reach(spark: SparkSession, root: str) -> DataFrame:
    """Count the daily, trailing seven-day and first-time distinct browsers that viewed each component.

    A browser counts as active for seven days after a view, and each later view extends that interval. The weekly
    count is a running sum of interval starts and ends, which avoids exploding every row into seven.
    """
    pageviews = Lake(spark, root).pageviews
    changes = materialize(_compute_audience_changes(pageviews), "audience")
    cumulative_window = Window.partitionBy("component_type").orderBy("end_date")
    return (
        explode_rows(
            changes.select("component_type").distinct(), all_days(pageviews), "end_date"
        )
        .join(changes, ["component_type", "end_date"], "left")
        .withColumn("week_browsers", F.sum("week_change").over(cumulative_window))
        .select(
            "component_type",
            "end_date",
            "day_browsers",
            "week_browsers",
            "new_browsers",
        )
        .fillna(0)
    )


def _compute_audience_changes(pageviews: DataFrame) -> DataFrame:
    """Compute daily browsers, new browsers and the change in the weekly count per component and ``end_date``."""
    day = F.col("received_date")
    count = F.col("count")
    null = F.lit(None)
    days_since_last_view = F.datediff(
        day,
        F.lag(day).over(
            Window.partitionBy("component_type", "browser_id").orderBy(day)
        ),
    )
    measures = ("day_browsers", "new_browsers", "week_change")
    daily_row = (day, count, F.when(F.col("is_new"), count), null)
    interval_start_row = (F.date_add(day, "days_left"), null, null, count)
    interval_end_row = (F.date_add(day, DAYS_PER_WEEK), null, null, -count)
    stacked_rows = F.stack(F.lit(3), *daily_row, *interval_start_row, *interval_end_row)
    return (
        explode_component_views(pageviews.filter(F.col("browser_id").isNotNull()))
        .select("component_type", "browser_id", day)
        .distinct()
        .withColumns(
            {
                "is_new": days_since_last_view.isNull(),
                "days_left": DAYS_PER_WEEK
                - F.least(days_since_last_view, F.lit(DAYS_PER_WEEK)),
            }
        )
        .groupBy("component_type", day, "is_new", "days_left")
        .count()
        .select("component_type", stacked_rows.alias("end_date", *measures))
        .groupBy("component_type", "end_date")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
