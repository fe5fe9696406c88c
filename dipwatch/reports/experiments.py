"""Reports on A/B test variant balance and experiment co-occurrence."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dipwatch.operators.matching import drop_null_pageview_ids
from dipwatch.sources.lake import Lake
from dipwatch.sources.literals import create_empty_table
from dipwatch.sources.scratch import materialize


def experiment_variant_balance(spark: SparkSession, root: str) -> DataFrame:
    """Check each experiment for sample ratio mismatch and for browsers assigned to multiple variants.

    Browsers seen in multiple variants are counted separately. ``chi_square`` tests the rest against an even split.
    """
    is_mixed = F.col("mixed")
    variant_counts = (
        Lake(spark, root)
        .full_pageviews.select("browser_id", F.inline("ab_tests"))
        .filter(
            F.col("browser_id").isNotNull()
            & F.col("name").isNotNull()
            & F.col("variant").isNotNull()
        )
        .groupBy("browser_id", F.col("name").alias("test_name"), "variant")
        .agg(F.bool_or("completed").alias("completed"))
        .withColumn(
            "mixed",
            F.count("*").over(Window.partitionBy("browser_id", "test_name")) > 1,
        )
        .groupBy("test_name", "variant")
        .agg(
            F.count_if(~is_mixed).alias("browsers"),
            F.count_if(is_mixed).alias("mixed_browsers"),
            F.count_if(~is_mixed & F.col("completed")).alias("completed_browsers"),
        )
    )
    test_window = Window.partitionBy("test_name")
    expected = F.col("even")
    return (
        variant_counts.withColumn("even", F.avg("browsers").over(test_window))
        .withColumn(
            "chi_square",
            F.sum(F.try_divide((F.col("browsers") - expected) ** 2, expected)).over(
                test_window
            ),
        )
        .drop("even")
    )


def frequent_test_combinations(
    spark: SparkSession, root: str, *, one_in: int = 1000
) -> DataFrame:
    """Find frequent itemsets of two or more experiments.

    An itemset must occur in at least ``1 / one_in`` of all pageviews, and in at least two pageviews.
    """
    baskets = materialize(
        drop_null_pageview_ids(Lake(spark, root).pageviews)
        .select("page_view_id", F.explode_outer("ab_tests.name").alias("name"))
        .groupBy("page_view_id")
        .agg(F.collect_set("name").alias("items"))
        .select("items", F.array_size("items").alias("size")),
        "baskets",
    )
    is_multi_test = F.col("size") > 1
    pageview_count, multi_test_count = baskets.agg(
        F.count("*"), F.count_if(is_multi_test)
    ).first()
    min_count = max(2, math.ceil(pageview_count / one_in))
    if multi_test_count < min_count:
        return create_empty_table(
            spark, "test_names array<string>, pageviews bigint, support double"
        )
    # FPGrowth rounds minSupport up to a row count; subtracting 0.5 avoids an off-by-one from floating-point error.
    itemsets = (
        FPGrowth(minSupport=(min_count - 0.5) / multi_test_count)
        .fit(baskets.filter(is_multi_test))
        .freqItemsets
    )
    return itemsets.filter(F.array_size("items") > 1).select(
        F.sort_array("items").alias("test_names"),
        F.col("freq").alias("pageviews"),
        (F.col("freq") / pageview_count).alias("support"),
    )
