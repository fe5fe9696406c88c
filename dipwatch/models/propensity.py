"""Model the probability that a pageview shows the epic component, to adjust expected counts for the traffic mix."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dipwatch.functions.pageviews import AUDIO, page_path, has_epic_view
from dipwatch.operators.calendar import max_day
from dipwatch.operators.matching import drop_null_pageview_ids
from dipwatch.settings import TRAFFIC_DIMENSIONS
from dipwatch.sources.lake import Lake
from dipwatch.sources.literals import create_literal_table
from dipwatch.sources.scratch import materialize, create_scratch_path

FEATURE_COLUMNS = ("section", "is_audio", *TRAFFIC_DIMENSIONS)

# Features are hashed into this many buckets, so the model size is fixed and unseen values need no special handling.
_NUM_WEIGHTS = 1 << 13


def impression_propensity(
    spark: SparkSession, root: str, *, held_out_days: int = 7, output: str | None = None
) -> DataFrame:
    """Fit the model on all but the latest days, save it as ``propensity_model``, and score the held-out days."""
    pageviews = Lake(spark, root).pageviews
    model_path = f"{output or create_scratch_path(spark, 'model')}/propensity_model"
    is_held_out = F.datediff(max_day(pageviews), "received_date") < held_out_days
    # Null out training ids so examples aggregate into weighted rows, making fitting cost independent of traffic volume.
    weighted_examples = materialize(
        build_examples(pageviews)
        .withColumn("page_view_id", F.when(is_held_out, F.col("page_view_id")))
        .groupBy("page_view_id", "viewed", *FEATURE_COLUMNS)
        .agg(F.count("*").alias("weight")),
        "examples",
    )
    fit(
        weighted_examples.filter(F.col("page_view_id").isNull())
    ).write().overwrite().save(model_path)
    return score(
        PipelineModel.load(model_path), drop_null_pageview_ids(weighted_examples)
    ).select("page_view_id", "viewed", "probability")


def _feature_columns() -> list[Column]:
    section = F.substring_index(page_path(), "/", 2)
    return [
        section.alias("section"),
        F.col("path").contains(AUDIO).alias("is_audio"),
        *map(F.col, TRAFFIC_DIMENSIONS),
    ]


def build_examples(pageviews: DataFrame) -> DataFrame:
    """Return one row per pageview, with the date and ``FEATURE_COLUMNS`` of its first record.

    The ``viewed`` label is true if any of its records has an epic view.
    """
    return (
        drop_null_pageview_ids(pageviews)
        .select(
            "page_view_id",
            F.struct("received_date", *_feature_columns()).alias("record"),
            has_epic_view().alias("viewed"),
        )
        .groupBy("page_view_id")
        .agg(F.min("record").alias("record"), F.bool_or("viewed").alias("viewed"))
        .select("page_view_id", "record.*", "viewed")
    )


def fit(weighted_examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression of ``viewed`` on ``FEATURE_COLUMNS``, weighting each example by ``weight``."""
    # One dummy example per class keeps the odds finite when the data is empty or has only one class.
    dummy_examples = ({"viewed": viewed, "weight": 1} for viewed in (False, True))
    prior = create_literal_table(
        weighted_examples.sparkSession, dummy_examples, "viewed boolean, weight bigint"
    )
    train_df = weighted_examples.unionByName(
        prior, allowMissingColumns=True
    ).withColumn("label", F.col("viewed").cast("double"))
    hasher = FeatureHasher(
        inputCols=list(FEATURE_COLUMNS), outputCol="features", numFeatures=_NUM_WEIGHTS
    )
    regression = LogisticRegression(weightCol="weight", regParam=0.001, tol=1e-4)
    return Pipeline(stages=[hasher, regression]).fit(train_df)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the predicted view ``probability`` to a DataFrame containing ``FEATURE_COLUMNS``."""
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias("probability")
    )
