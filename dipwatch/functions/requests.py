"""JSON serialization and parsing of requests, which identify the feature, platform and execution to check."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dipwatch.functions.times import SECOND

# Queue delivery delays for new requests and retries.
FIRST_DELAY = 30 * SECOND
RETRY_DELAY = 180 * SECOND

# JSON path of each id in the request body.
REQUEST_PATHS = {
    "feature_id": "monitoringEvent.featureId",
    "platform_id": "monitoringEvent.platformId",
    "execution_id": "queryExecutionId",
}


def request_body() -> Column:
    """Serialize the row's ``feature_id``, ``platform_id`` and ``execution_id`` as a JSON request body."""
    event = F.struct(
        F.col("feature_id").alias("featureId"), F.col("platform_id").alias("platformId")
    )
    execution = F.col("execution_id").alias("queryExecutionId")
    return F.to_json(F.struct(event.alias("monitoringEvent"), execution))


def parse_json_with_sentinel(text: Column) -> Column:
    """Parse the text as the first element of a JSON array, with its hash appended as a sentinel.

    Spark's parser ignores anything after the first value. Inside the array, trailing content either causes
    a syntax error or displaces the sentinel, which it cannot forge because the hash covers the whole text.
    """
    return F.try_parse_json(
        F.concat(
            F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")
        )
    )


def request_values(text: Column, parsed: Column) -> dict[str, Column]:
    """Extract each id from the parsed body as a variant. All are null unless the body is exactly one JSON value."""
    sentinel_matches = F.try_variant_get(parsed, "$[1]", "bigint") == F.xxhash64(text)
    return {
        name: F.when(
            sentinel_matches, F.try_variant_get(parsed, f"$[0].{path}", "variant")
        )
        for name, path in REQUEST_PATHS.items()
    }


def request_ids() -> Column:
    """Return the row's three ``request_values`` as a struct if all are strings, otherwise null.

    Types are checked on variants because ``from_json`` would coerce the number 7 to the string "7".
    """
    feature_valid, platform_valid, execution_valid = (
        F.schema_of_variant(name) == "STRING" for name in REQUEST_PATHS
    )
    ids = F.struct(*(F.col(name).cast("string").alias(name) for name in REQUEST_PATHS))
    return F.when(feature_valid & platform_valid & execution_valid, ids)
