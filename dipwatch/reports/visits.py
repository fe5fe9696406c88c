"""Attribution of impressions to visit entry pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dipwatch.functions.pageviews import has_epic_view
from dipwatch.operators.chains import trace_to_roots
from dipwatch.operators.matching import drop_null_pageview_ids
from dipwatch.sources.lake import Lake
from dipwatch.sources.scratch import materialize


def impression_entry_paths(spark: SparkSession, root: str) -> DataFrame:
    """Trace each epic impression back through its visit, and count impressions and steps per entry page.

    Impressions whose chain of previous pageviews contains a cycle are aggregated into one row flagged ``looped``.
    """
    pageviews = (
        drop_null_pageview_ids(Lake(spark, root).pageviews)
        .withColumn("wanted", has_epic_view())
        .groupBy(F.col("page_view_id").alias("node"))
        .agg(
            F.min("previous_page_view_id").alias("parent"),
            F.min("path").alias("entry_path"),
            F.bool_or("wanted").alias("wanted"),
        )
    )
    pageviews = materialize(pageviews, "pageviews")
    # Traverse IDs only, and aggregate per visit before the join, so that each path is shuffled at most once.
    visits = trace_to_roots(pageviews).groupBy(F.col("root").alias("node"))
    visits = visits.agg(
        F.count("*").alias("impressions"),
        F.max("steps").alias("most"),
        F.sum("steps").alias("steps"),
    )
    return (
        visits.join(pageviews.select("node", "entry_path"), "node", "left")
        .groupBy(F.col("node").isNull().alias("looped"), "entry_path")
        .agg(
            F.sum("impressions").alias("impressions"),
            F.max("most").alias("max_steps"),
            (F.sum("steps") / F.sum("impressions")).alias("mean_steps"),
        )
    )
