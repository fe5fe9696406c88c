"""Explicit schemas for the input tables. Skipping schema inference means opening a table triggers no Spark job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

_PAGEVIEW_FLAT_FIELDS = """
    page_view_id string, received_date date, received_at timestamp, event_at timestamp, browser_id bigint,
    browser_version string, device_type string, country_code string, path string,
    previous_page_view_id string"""

PAGEVIEW_FULL_SCHEMA = f"""{_PAGEVIEW_FLAT_FIELDS},
    ab_tests array<struct<name string, variant string, completed boolean>>,
    component_events array<struct<component struct<type string, id string>, action string>>"""

# Spark does not prune fields inside exploded arrays, so the default schema omits the rarely used ones.
_MONITORED_ARRAY_FIELDS = """
    ab_tests array<struct<name string, completed boolean>>,
    component_events array<struct<component struct<type string>, action string>>"""

# Pageview fields required to run monitors.
MONITORED_FIELDS = f"""
    page_view_id string, received_date date, browser_version string, device_type string, path string,
    {_MONITORED_ARRAY_FIELDS}"""

TABLE_SCHEMAS = {
    "pageview": f"{_PAGEVIEW_FLAT_FIELDS}, {_MONITORED_ARRAY_FIELDS}",
    "features": "feature_id string, list_no int, platforms array<string>",
    "monitors": """
        monitor_id bigint, feature_id string, platform_id string, device_text string, skip_text string,
        test_text string, test_completed boolean, component_type string, component_action string,
        thresholds array<int>""",
    "queue_messages": "message_id bigint, stage string, sent_at timestamp, due_at timestamp, body string",
    "execution_states": """
        state_id bigint, execution_id string, changed_at timestamp, run_state string, scanned_bytes bigint""",
    "execution_rows": "execution_id string, row_no int, cells array<string>",
    "threshold_edits": "edit_id bigint, monitor_id bigint, edited_at timestamp, threshold int",
    "app_releases": "release_id bigint, platform_id string, browser_version string, released_at timestamp",
    "incidents": "incident_id bigint, monitor_id bigint, first_date date, last_date date, cause string",
}


def prune_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Project a catalog table onto ``schema`` so that Spark reads only the declared fields inside its arrays.

    Columns missing from the table are omitted, so only the jobs that need them fail.
    """

    def prune_array(array: Column, dtype: DataType) -> Column:
        if not isinstance(dtype, StructType):
            return array
        return F.arrays_zip(
            *(
                prune_array(array[field.name], field.dataType).alias(field.name)
                for field in dtype
            )
        )

    def prune_column(name: str, expected: DataType) -> Column:
        actual = df.schema[name].dataType
        has_extra_fields = find_schema_mismatches(
            expected, actual
        ) and not find_schema_mismatches(actual, expected)
        return (
            prune_array(df[name], expected.elementType)
            if has_extra_fields
            else df[name]
        )

    available_fields = (
        field for field in StructType.fromDDL(schema) if field.name in df.columns
    )
    return df.select(
        *(
            prune_column(field.name, field.dataType).alias(field.name)
            for field in available_fields
        )
    )


def find_schema_mismatches(
    actual: DataType, expected: DataType, path: str = ""
) -> list[str]:
    """Return a message for each ``expected`` field, at any depth, that is missing or has another type in ``actual``."""
    if isinstance(expected, ArrayType) and isinstance(actual, ArrayType):
        return find_schema_mismatches(actual.elementType, expected.elementType, path)
    if isinstance(expected, StructType) and isinstance(actual, StructType):
        mismatches = []
        for field in expected:
            field_path = f"{path}.{field.name}" if path else field.name
            if field.name in actual.names:
                mismatches += find_schema_mismatches(
                    actual[field.name].dataType, field.dataType, field_path
                )
            else:
                mismatches.append(f"{field_path} is missing")
        return mismatches
    return (
        []
        if actual == expected
        else [f"{path} is {actual.simpleString()}, not {expected.simpleString()}"]
    )
