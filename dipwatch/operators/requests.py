"""Decode queue messages into requests and validate them against the catalogue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dipwatch.functions.requests import (
    request_ids,
    request_values,
    parse_json_with_sentinel,
)
from dipwatch.operators.catalogue import PAIR, active_monitors
from dipwatch.settings import PLATFORMS

REQUEST_COLUMNS = ["execution_id", *PAIR]

# Message validation statuses, in order of precedence.
MALFORMED = "malformed"
UNKNOWN_FEATURE = "unknown_feature"
UNKNOWN_PLATFORM = "unknown_platform"
UNSUPPORTED_PAIR = "unsupported_pair"
OK = "ok"


def decode(messages: DataFrame) -> DataFrame:
    """Add ``feature_id``, ``platform_id`` and ``execution_id``; all are null if the body is malformed."""
    body = F.col("body")
    parsed = messages.withColumn("sealed", parse_json_with_sentinel(body)).withColumns(
        request_values(body, F.col("sealed"))
    )
    # The generator blocks predicate pushdown. With a plain projection Spark would inline the parse expression
    # into every downstream filter on an id, and parse each body many times.
    return parsed.select(*messages.columns, F.inline(F.array(request_ids())))


def parse_requests(messages: DataFrame) -> DataFrame:
    """Return the decoded messages that are well-formed requests, whether or not their ids are known."""
    return decode(messages).filter(F.col("execution_id").isNotNull())


def get_monitored_requests(messages: DataFrame, monitors: DataFrame) -> DataFrame:
    """Return the requests whose feature and platform have a monitor, with that monitor's ``thresholds``."""
    return parse_requests(messages).join(
        active_monitors(monitors).select(*PAIR, "thresholds"), PAIR
    )


def with_id_error(decoded: DataFrame, features: DataFrame) -> DataFrame:
    """Add ``id_fault``: ``UNKNOWN_FEATURE`` or ``UNKNOWN_PLATFORM`` for a request with an unknown id, else null."""
    known_features = features.select("feature_id", F.lit(True).alias("known"))
    id_error = F.when(
        F.col("feature_id").isNotNull() & F.col("known").isNull(), UNKNOWN_FEATURE
    ).when(~F.col("platform_id").isin(*PLATFORMS), UNKNOWN_PLATFORM)
    return (
        decoded.join(known_features, "feature_id", "left")
        .withColumn("id_fault", id_error)
        .drop("known")
    )


def _validation_status() -> Column:
    return (
        F.when(F.col("execution_id").isNull(), MALFORMED)
        .when(F.col("id_fault").isNotNull(), F.col("id_fault"))
        .when(F.col("monitor_id").isNull(), UNSUPPORTED_PAIR)
        .otherwise(OK)
    )


def validate_messages(
    messages: DataFrame, features: DataFrame, monitors: DataFrame
) -> DataFrame:
    """Decode each message and add its validation status as ``verdict`` and its monitor's ``thresholds``."""
    supported_pairs = active_monitors(monitors).select(
        *PAIR, "monitor_id", "thresholds"
    )
    enriched = with_id_error(decode(messages), features).join(
        supported_pairs, PAIR, "left"
    )
    return enriched.withColumn("verdict", _validation_status()).drop(
        "id_fault", "monitor_id"
    )
