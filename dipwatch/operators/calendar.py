"""Date range helpers. Date arrays are scalar subqueries that read only the table's date column."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dipwatch.functions.times import count_distinct_hours

DAYS_PER_WEEK = 7


def all_days(df: DataFrame, date_col: Column | str = "received_date") -> Column:
    """Return every date from the earliest to the latest, including dates with no rows."""
    return df.agg(F.sequence(F.min(date_col), F.max(date_col))).scalar()


def present_days(pageviews: DataFrame) -> Column:
    """Return the distinct received dates as a sorted array."""
    return (
        pageviews.select("received_date")
        .distinct()
        .agg(F.sort_array(F.collect_list("received_date")))
        .scalar()
    )


def max_day(df: DataFrame, date_col: str = "received_date") -> Column:
    """Return the latest date."""
    return df.agg(F.max(date_col)).scalar()


def explode_rows(df: DataFrame, values: Column, output_col: str) -> DataFrame:
    """Explode an array, such as a date range, into ``output_col``, with one row per element."""
    # Subqueries aren't allowed inside a generator, hence the two steps.
    return df.withColumn(output_col, values).withColumn(
        output_col, F.explode(output_col)
    )


def received_between(
    pageviews: DataFrame, first_day: date | None, last_day: date | None
) -> DataFrame:
    """Filter pageviews to an inclusive ``received_date`` range. A bound of None leaves that side unbounded."""
    if first_day:
        pageviews = pageviews.filter(F.col("received_date") >= first_day)
    if last_day:
        pageviews = pageviews.filter(F.col("received_date") <= last_day)
    return pageviews


def days_covered(
    pageviews: DataFrame, first_day: date | None, last_day: date | None
) -> list[date]:
    """List the dates in an inclusive range. Missing bounds default to the earliest and latest received date, if any."""
    if first_day is None or last_day is None:
        min_date, max_date = pageviews.agg(
            F.min("received_date"), F.max("received_date")
        ).first()
        if min_date is None:
            return []
        first_day, last_day = first_day or min_date, last_day or max_date
    return [
        first_day + timedelta(days=offset)
        for offset in range((last_day - first_day).days + 1)
    ]


def with_hours_seen(daily_df: DataFrame, pageviews: DataFrame) -> DataFrame:
    """Add ``hours_seen``: the number of distinct hours on ``check_date`` in which the collector received data."""
    by_day = pageviews.groupBy(F.col("received_date").alias("check_date"))
    hour_counts = by_day.agg(count_distinct_hours("received_at").alias("hours_seen"))
    return daily_df.join(hour_counts, "check_date", "left").fillna(0, ["hours_seen"])
