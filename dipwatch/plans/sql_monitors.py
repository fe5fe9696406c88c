"""User-defined monitors written as complete SQL queries."""

import json
import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dipwatch.functions.alerts import CHECK_FAILED, alert_target
from dipwatch.operators.checks import build_alerts, evaluate_checks
from dipwatch.operators.executions import COUNT_PATTERN
from dipwatch.operators.isolation import QUERY_ERRORS, describe_error
from dipwatch.settings import DEFAULT_STAGE, yesterday
from dipwatch.sources import schemas
from dipwatch.sources.lake import Lake
from dipwatch.sources.literals import create_empty_table, create_literal_table
from dipwatch.sources.outputs import overwrite_check_date
from dipwatch.sources.scratch import materialize, create_scratch_path, scratch_scope

log = logging.getLogger(__name__)

_COUNTS_SCHEMA = "monitor_name string, label string, count_text string, count bigint"
_TOTALS_SCHEMA = (
    "monitor_name string, thresholds array<bigint>, total bigint, error_text string"
)


class InvalidQueryError(ValueError):
    """Raised when a monitor's query reads a disallowed table or does not return labels and integer counts."""


@dataclass(frozen=True)
class SqlMonitor:
    """A query whose first two columns are a label and a count, and the thresholds that the counts' sum must exceed.

    In the query, ``:day`` stands for the checked day.
    """

    name: str
    query: str
    thresholds: Sequence[int]


def read_sql_monitors(path: str) -> list[SqlMonitor]:
    """Load monitors from a JSON file containing a list of objects with ``name``, ``query`` and ``thresholds``."""
    return [SqlMonitor(**entry) for entry in json.loads(Path(path).read_text())]


def sql_monitor_run(
    spark: SparkSession,
    root: str,
    *,
    monitors: Sequence[SqlMonitor],
    tables: Sequence[str] = ("pageview",),
    day: date | None = None,
    stage: str = DEFAULT_STAGE,
    team: str = "sql-monitors",
    output: str | None = None,
) -> DataFrame:
    """Run each monitor's query against ``tables`` for ``day`` (default: yesterday) and check its thresholds.

    A monitor's outcome is 'error' if its SQL is not a query, reads a disallowed table, fails, or returns a
    non-integer count; other monitors are unaffected. Overwrites the day's partition of ``sql_counts``,
    ``sql_results`` and ``sql_alerts``. Each monitor that errors or fails a check gets one alert row, including any
    ``error_text``.
    """
    if len({monitor.name for monitor in monitors}) < len(monitors):
        raise ValueError("Each monitor needs a name of its own")
    lake, day, output = (
        Lake(spark, root),
        day or yesterday(),
        output or create_scratch_path(spark, "sql-monitors"),
    )
    declared_schemas = schemas.TABLE_SCHEMAS | {
        "pageview": schemas.PAGEVIEW_FULL_SCHEMA
    }
    allowed_tables = {
        name: (
            lake.read(name, declared_schemas[name])
            if name in declared_schemas
            else lake.read_as_stored(name)
        )
        for name in tables
    }
    count_dfs = [create_empty_table(spark, _COUNTS_SCHEMA)]

    def try_run_monitor(monitor: SqlMonitor) -> dict:
        try:
            count_dfs.append(
                materialize(
                    _select_counts_by_position(
                        _run_query(spark, monitor.query, allowed_tables, day), monitor
                    ),
                    "counts",
                )
            )
            return {"total": _sum_counts(count_dfs[-1])}
        except (*QUERY_ERRORS, InvalidQueryError) as error:
            log.error(
                "Monitor %s could not run: %s",
                monitor.name,
                error_text := describe_error(error),
            )
            return {"error_text": error_text}

    with scratch_scope():
        outcomes = [
            {"monitor_name": monitor.name, "thresholds": monitor.thresholds}
            | try_run_monitor(monitor)
            for monitor in monitors
        ]
        totals = create_literal_table(spark, outcomes, _TOTALS_SCHEMA)
        totals_with_ids = totals.withColumns(
            {"feature_id": F.col("monitor_name"), "platform_id": F.lit(team)}
        )
        alerts = build_alerts(
            totals_with_ids,
            alert_target(F.lit(stage)),
            F.isnull("total"),
            "monitor_name",
            "error_text",
        )
        results = overwrite_check_date(
            output,
            day,
            sql_counts=reduce(DataFrame.unionByName, count_dfs),
            sql_results=evaluate_checks(totals, "monitor_name"),
            sql_alerts=alerts.drop("feature_id", "platform_id"),
        )["sql_results"]
    outcome = (
        F.when(F.isnull("actual"), "error")
        .when(F.col("acceptable"), "passed")
        .otherwise(CHECK_FAILED)
    )
    return results.select(
        "monitor_name", "check_no", "actual", "expected", outcome.alias("outcome")
    )


def _run_query(
    spark: SparkSession, query: str, allowed_tables: Mapping[str, DataFrame], day: date
) -> DataFrame:
    """Validate and run a query. Spark executes commands eagerly, so the SQL must first parse as a query."""
    query = query.strip().removesuffix(";")
    logical_plan = spark._jsparkSession.sessionState().sqlParser().parseQuery(query)
    for name in re.findall(r"'UnresolvedRelation \[(.*?)\]", logical_plan.treeString()):
        # An unqualified name that is not in the catalog is either a CTE or will fail to resolve anyway.
        if name.lower() not in allowed_tables and (
            "," in name or spark.catalog.tableExists(f"`{name}`")
        ):
            raise InvalidQueryError(
                f"The query reads {name.replace(', ', '.')}; it may read: {', '.join(allowed_tables)}"
            )
    ctes = "".join(
        f"`{name}` AS (SELECT * FROM {{table_{index}}}), "
        for index, name in enumerate(allowed_tables)
    )
    table_args = {
        f"table_{index}": df for index, df in enumerate(allowed_tables.values())
    }
    escaped_query = query.replace("{", "{{").replace("}", "}}") if table_args else query
    return spark.sql(
        f"WITH {ctes}monitored AS ({escaped_query}\n) SELECT * FROM monitored",
        {"day": day},
        **table_args,
    )


def _select_counts_by_position(result: DataFrame, monitor: SqlMonitor) -> DataFrame:
    if len(result.columns) < 2:
        raise InvalidQueryError("The query must return a label and a count")
    renamed = result.toDF(*(f"column_{index}" for index in range(len(result.columns))))
    label, count_text = (renamed[index].cast("string") for index in (0, 1))
    count = F.when(count_text.rlike(COUNT_PATTERN), count_text.try_cast("bigint"))
    monitor_name = F.lit(monitor.name).alias("monitor_name")
    return renamed.select(
        monitor_name,
        label.alias("label"),
        count_text.alias("count_text"),
        count.alias("count"),
    )


def _sum_counts(counts: DataFrame) -> int:
    invalid_count = F.when(F.isnull("count"), F.coalesce("count_text", F.lit("null")))
    total, invalid_example = counts.agg(F.sum("count"), F.min(invalid_count)).first()
    if invalid_example is not None:
        raise InvalidQueryError(
            f"The query returned the count {invalid_example!r}, which is no integer"
        )
    return total or 0
