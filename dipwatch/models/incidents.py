"""Outage classifier for daily totals, trained on recorded incidents."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dipwatch.functions.numbers import zero_if_null
from dipwatch.operators.calendar import DAYS_PER_WEEK
from dipwatch.operators.incidents import with_incident_coverage
from dipwatch.operators.totals import compute_daily_totals, count_device_records
from dipwatch.sources.lake import Lake
from dipwatch.sources.scratch import materialize

INCIDENT_FEATURES = ("shortfall", "surprise")

# The baseline rate is the upper quartile over this many days, so even a long outage doesn't become the baseline.
_LOOKBACK_DAYS = 8 * DAYS_PER_WEEK
# Additive smoothing, in impressions, so that a drop from 2 to 0 isn't scored as a full outage.
_DAMPING = 5


def incident_classifier(
    spark: SparkSession, root: str, *, held_out_days: int = 10
) -> DataFrame:
    """Predict the outage probability for each monitor's latest days, training on the earlier days.

    If the training data lacks either class, the score falls back to the fraction of expected impressions missing.
    """
    lake = Lake(spark, root)
    age_days = F.datediff(
        F.max("check_date").over(Window.partitionBy("monitor_id")), "check_date"
    )
    traffic = (
        count_device_records(lake.pageviews, lake.monitors, "received_date")
        .groupBy("monitor_id", F.col("received_date").alias("check_date"))
        .agg(F.sum("records").alias("records"))
    )
    totals = compute_daily_totals(lake.pageviews, lake.monitors).join(
        traffic, ["monitor_id", "check_date"], "left"
    )
    examples = with_incident_features(with_incident_coverage(totals, lake.incidents))
    examples = materialize(
        examples.withColumn("held_out", age_days < held_out_days), "symptoms"
    )
    score = fit_incident_score(examples.filter(~F.col("held_out")))
    return examples.filter("held_out").select(
        "monitor_id", "check_date", "total", "covered", score.alias("score")
    )


def fit_incident_score(train_df: DataFrame) -> Column:
    """Fit a logistic regression on ``INCIDENT_FEATURES`` and return the probability of ``covered`` as an expression."""
    if train_df.select("covered").distinct().count() < 2:
        return F.col("shortfall")
    features = array_to_vector(F.array(*INCIDENT_FEATURES))
    label = F.col("covered").cast("double")
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(
        train_df.withColumns({"features": features, "label": label})
    )
    log_odds = (
        sum(
            F.col(name) * float(weight)
            for name, weight in zip(INCIDENT_FEATURES, model.coefficients)
        )
        + model.intercept
    )
    return 1 / (1 + F.exp(-log_odds))


def with_incident_features(totals: DataFrame) -> DataFrame:
    """Add features measuring how far each total is below the value expected from that day's traffic.

    ``shortfall`` is the missing fraction, and ``surprise`` grows with its statistical significance. Neither uses
    future data. Traffic is the number of ``records`` on the monitor's devices, so a holiday lowers the expected
    value but an outage does not.
    """
    lookback_window = (
        Window.partitionBy("monitor_id")
        .orderBy("check_date")
        .rowsBetween(-_LOOKBACK_DAYS, 0)
    )
    total = F.col("total")
    records = F.col("records")
    expected = F.col("expected")
    missing = F.greatest(expected - total, F.lit(0))
    return (
        totals.withColumn(
            "usual_rate",
            F.percentile(F.try_divide(total, records), 0.75).over(lookback_window),
        )
        .withColumn("expected", zero_if_null(F.col("usual_rate") * records))
        .select(
            *totals.columns,
            (missing / (expected + _DAMPING)).alias("shortfall"),
            F.log1p(missing / F.sqrt(expected + _DAMPING)).alias("surprise"),
        )
    )
