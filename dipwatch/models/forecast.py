"""Forecasts of daily totals: a per-monitor level multiplied by a shared trend and weekly seasonality.

A single monitor has few observations per weekday, but all monitors share the same underlying traffic, so trend and
seasonality are pooled across monitors. Every estimate is a median, which is robust to unrecorded outages.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dipwatch.functions.numbers import zero_if_null
from dipwatch.operators.calendar import DAYS_PER_WEEK, with_hours_seen
from dipwatch.operators.incidents import with_incident_coverage
from dipwatch.operators.totals import compute_daily_totals
from dipwatch.sources.lake import Lake

# Converts a median absolute error to a standard deviation, assuming normally distributed errors.
_MAD_TO_STDDEV = 1.4826
# Damp the trend: growth measured over a few weeks is mostly noise, and extrapolating it in full overshoots.
_GROWTH_DAMPING = 1 / 3
# Floor on the relative standard deviation: daily news moves even large counts by about this fraction.
_MIN_DISPERSION = 0.05


def forecast_daily_totals(
    spark: SparkSession,
    root: str,
    *,
    held_out_days: int = DAYS_PER_WEEK,
    deviations: float = 3
) -> DataFrame:
    """Forecast the last ``held_out_days`` from the preceding days, and return each forecast with the actual total.

    ``lower_bound`` is ``deviations`` standard deviations below the forecast, and can serve as a threshold.
    """
    lake = Lake(spark, root)
    by_monitor = Window.partitionBy("monitor_id")
    daily_totals = with_incident_coverage(
        with_hours_seen(
            compute_daily_totals(lake.pageviews, lake.monitors), lake.pageviews
        ),
        lake.incidents,
    )
    held_out = F.col("held_out")
    stalled = F.col("stalled")
    # A stall deflates that day's total and inflates the next day's, which includes the backlog.
    excluded = (
        F.col("covered")
        | stalled
        | F.lag(stalled, 1, False).over(by_monitor.orderBy("check_date"))
    )
    history = (
        daily_totals.withColumn(
            "held_out",
            F.datediff(F.max("check_date").over(by_monitor), "check_date")
            < held_out_days,
        )
        .withColumn(
            "stalled",
            F.col("hours_seen")
            < F.median(F.when(~held_out, F.col("hours_seen"))).over(by_monitor),
        )
        .withColumn("observed", F.when(~held_out & ~excluded, F.col("total")))
    )
    forecasts = with_forecast(history, deviations).filter(held_out)
    return forecasts.select(
        "monitor_id", "check_date", "total", "forecast", "lower_bound"
    )


def with_forecast(df: DataFrame, deviations: float) -> DataFrame:
    """Add ``forecast`` and ``lower_bound``. Expects one row per monitor and ``check_date``, with no date gaps.

    The model is fitted on the ``observed`` column only. Leave it null for excluded and future days.
    """
    by_monitor = Window.partitionBy("monitor_id")
    day = F.col("check_date")
    by_weekday = Window.partitionBy("monitor_id", F.dayofweek(day))
    observed = F.col("observed")
    traffic = F.col("traffic")
    forecast = F.col("forecast")
    weekly_growth = (
        F.coalesce(F.median("weekly_change").over(by_monitor), F.lit(1))
        ** _GROWTH_DAMPING
    )
    detrended = traffic / F.col("trend")
    seasonality = F.coalesce(
        F.median(detrended).over(by_weekday),
        F.median(detrended).over(by_monitor),
        F.lit(1),
    )
    residual_stddev = _MAD_TO_STDDEV * F.median(F.abs(observed - forecast)).over(
        by_monitor
    )
    # Counts vary by at least their square root (Poisson noise), however well the model fits the history.
    stddev = F.greatest(residual_stddev, F.sqrt(forecast), _MIN_DISPERSION * forecast)
    return (
        df.withColumn(
            "relative", F.try_divide(observed, F.median(observed).over(by_monitor))
        )
        .withColumn(
            "traffic", F.median(F.nullifzero("relative")).over(Window.partitionBy(day))
        )
        .withColumn(
            "weekly_change",
            traffic / F.lag(traffic, DAYS_PER_WEEK).over(by_monitor.orderBy(day)),
        )
        .withColumn(
            "trend",
            weekly_growth
            ** (F.datediff(day, F.max(day).over(by_monitor)) / DAYS_PER_WEEK),
        )
        .withColumn("shape", F.col("trend") * seasonality)
        .withColumn(
            "forecast",
            F.col("shape")
            * zero_if_null(F.median(observed / F.col("shape")).over(by_monitor)),
        )
        .select(
            *df.columns,
            forecast,
            F.greatest(forecast - deviations * stddev, F.lit(0)).alias("lower_bound")
        )
    )
