"""Point-in-time lookup of threshold edits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dipwatch.functions.times import check_time


def with_effective_edit(daily_df: DataFrame, edits: DataFrame) -> DataFrame:
    """Add the ``edit_id`` and ``threshold`` of the monitor's latest edit as of the check time for ``check_date``.

    Edits and checks are unioned and ordered by time per monitor. An edit sorts before a check with the same timestamp.
    """
    monitor_window = Window.partitionBy("monitor_id").orderBy(
        "moment", F.col("edit.edit_id").asc_nulls_last()
    )
    edit = F.struct("edit_id", "threshold").alias("edit")
    edit_events = edits.select("monitor_id", F.col("edited_at").alias("moment"), edit)
    return (
        daily_df.withColumn("moment", check_time("check_date"))
        .unionByName(edit_events, allowMissingColumns=True)
        .withColumn("edit", F.last("edit", ignorenulls=True).over(monitor_window))
        .filter(F.col("check_date").isNotNull())
        .select(*daily_df.columns, "edit.*")
    )
