"""Flag dates that fall within a recorded incident."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_incident_coverage(daily_df: DataFrame, incidents: DataFrame) -> DataFrame:
    """Add ``covered``: whether ``check_date`` falls within any incident for the row's monitor.

    A date is covered if the latest end date among incidents started by then is on or after it. An incident with
    no end date is ongoing.
    """
    incident_starts = incidents.select(
        "monitor_id",
        F.col("first_date").alias("check_date"),
        F.coalesce("last_date", F.lit(date.max)).alias("end"),
    )
    latest_end = F.max("end").over(
        Window.partitionBy("monitor_id").orderBy("check_date")
    )
    return (
        daily_df.unionByName(incident_starts, allowMissingColumns=True)
        .withColumn(
            "covered", F.coalesce(latest_end >= F.col("check_date"), F.lit(False))
        )
        .filter(F.col("end").isNull())
        .drop("end")
    )
