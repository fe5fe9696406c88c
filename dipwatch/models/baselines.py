"""Per-monitor baselines, estimated from daily totals alone."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dipwatch.functions.checks import passes
from dipwatch.functions.numbers import to_wide_decimal
from dipwatch.functions.series import (
    from_moments,
    median,
    median_absolute_deviation,
    collect_series,
)
from dipwatch.operators.calendar import DAYS_PER_WEEK
from dipwatch.operators.totals import compute_daily_totals
from dipwatch.sources.lake import Lake


def _load_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return compute_daily_totals(lake.pageviews, lake.monitors)


def trailing_anomaly_scores(
    spark: SparkSession, root: str, *, days: int = 2 * DAYS_PER_WEEK, spreads: float = 5
) -> DataFrame:
    """Score each total by its distance from the trailing median, in median absolute deviations.

    Medians are used because an outage in the trailing window would lower a mean and mask the next outage.
    """
    trailing_window = (
        Window.partitionBy("monitor_id").orderBy("check_date").rowsBetween(-days, -1)
    )
    history, baseline, spread, total = (
        F.col(name) for name in ("history", "baseline", "spread", "total")
    )
    return (
        _load_daily_totals(spark, root)
        .withColumn("history", F.collect_list(total).over(trailing_window))
        .filter(F.array_size(history) == days)
        .withColumn("baseline", median(history))
        .withColumn("spread", median_absolute_deviation(history, baseline))
        .withColumns(
            {
                "score": F.try_divide(total - baseline, spread),
                "too_low": total < baseline - spreads * spread,
            }
        )
        .drop("history")
    )


def clipped_baseline(
    spark: SparkSession, root: str, *, deviations: int = 2
) -> DataFrame:
    """Compute each monitor's mean and standard deviation after removing outlier days by iterative sigma clipping.

    ``rounds`` counts the iterations that removed at least one day. Distances are compared in exact integer arithmetic.
    """

    def build_state(
        inliers: Column, previous_size: Column, iterations: Column
    ) -> Column:
        return F.struct(
            inliers.alias("kept"),
            previous_size.alias("size_before"),
            iterations.alias("passes"),
        )

    def clip_outliers(acc: Column, _: Column) -> Column:
        size = F.array_size(acc["kept"])
        next_state = build_state(
            _near_mean(acc["kept"], deviations), size, acc["passes"] + 1
        )
        return F.when(size == acc["size_before"], acc).otherwise(next_state)

    # Every iteration but the last removes a day, so one iteration per day guarantees convergence.
    final_state = F.aggregate(
        "totals", build_state(F.col("totals"), F.lit(0), F.lit(0)), clip_outliers
    )
    inliers = F.col("settled.kept")
    size = F.array_size("settled.kept")
    return (
        _load_daily_totals(spark, root)
        .groupBy("monitor_id")
        .agg(F.collect_list("total").alias("totals"))
        .withColumn("settled", final_state)
        .select(
            "monitor_id",
            (F.col("settled.passes") - 1).alias("rounds"),
            size.cast("bigint").alias("kept_days"),
            from_moments(inliers, lambda total, _: total.cast("double") / size).alias(
                "baseline"
            ),
            from_moments(
                inliers, lambda _, scaled_variance: F.sqrt(scaled_variance) / size
            ).alias("deviation"),
        )
    )


def _near_mean(values: Column, deviations: int) -> Column:
    def drop_outliers(total: Column, scaled_variance: Column) -> Column:
        def is_inlier(value: Column) -> Column:
            scaled_residual = to_wide_decimal(value) * F.array_size(values) - total
            return scaled_residual * scaled_residual <= scaled_variance * deviations**2

        return F.filter(values, is_inlier)

    return from_moments(values, drop_outliers)


def adaptive_baseline(
    spark: SparkSession,
    root: str,
    *,
    alert_share: float = 0.5,
    learning_rate: float = 0.25
) -> DataFrame:
    """Check each daily total against a fraction of an exponential moving average that excludes outages.

    The baseline is initialized to the first week's median and updated only on days that don't alert.
    """

    def append_baseline(baselines: Column, total: Column) -> Column:
        current = F.element_at(baselines, -1)
        updated = (1 - learning_rate) * current + learning_rate * total
        return F.array_append(
            baselines,
            F.when(passes(total, alert_share * current), updated).otherwise(current),
        )

    days = F.col("days")
    first_week = F.slice(days, 1, DAYS_PER_WEEK)
    later_days = F.slice(days, DAYS_PER_WEEK + 1, F.array_size(days))
    baseline = F.get("baselines", F.col("place"))
    return (
        _load_daily_totals(spark, root)
        .groupBy("monitor_id")
        .agg(collect_series("check_date", "total").alias("days"))
        .withColumn(
            "baselines",
            F.aggregate(
                later_days["total"],
                F.array(median(first_week["total"])),
                append_baseline,
            ),
        )
        .select(
            "monitor_id", "baselines", F.posexplode(later_days).alias("place", "day")
        )
        .select("monitor_id", "day.check_date", "day.total", baseline.alias("baseline"))
        .withColumn("alert", ~passes(F.col("total"), alert_share * F.col("baseline")))
    )
