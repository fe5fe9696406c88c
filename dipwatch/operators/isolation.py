"""Run monitors in a shared scan, with per-monitor failure isolation."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dipwatch.functions.rules import RULE_FIELDS
from dipwatch.operators.matching import match_rules
from dipwatch.operators.totals import count_by_version, with_total
from dipwatch.sources.literals import create_empty_table, create_literal_table
from dipwatch.sources.scratch import materialize

log = logging.getLogger(__name__)

QUERY_ERRORS = (PySparkException, Py4JJavaError)
_COUNTS_SCHEMA = "monitor_name string, browser_version string, impressions bigint"

# Number of subgroups to split a monitor group into when its job fails.
_NUM_SPLITS = 4

MonitorGroup = tuple[str, ...]


@dataclass(frozen=True)
class IsolatedRunResult:
    """Results of running a group of monitors, keyed by ``monitor_name``.

    ``counts`` holds the impressions per version for monitors that succeeded. ``totals`` has one row per monitor,
    with either its ``total`` or its ``error_text``.
    """

    counts: DataFrame
    totals: DataFrame


def tag_by_conditions(rows: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Emit each row once per matching condition, with the condition's name as ``monitor_name``."""
    names = F.array(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    return rows.withColumn("monitor_name", F.explode(names)).filter(
        F.col("monitor_name").isNotNull()
    )


def count_isolated(
    spark: SparkSession,
    names: Sequence[str],
    tagged: Callable[[MonitorGroup], DataFrame],
) -> IsolatedRunResult:
    """Count impressions for the named monitors; ``tagged`` returns a group's rows in ``tag_by_conditions`` format.

    Query analysis runs first to catch invalid monitors without reading data, and the rest then run in one job.
    If either step fails, the group is split and each subgroup retried, isolating the failing monitor in a
    logarithmic number of attempts.
    """
    errors: dict[str, str] = {}
    analyse = cache(tagged)

    def count_group(group: MonitorGroup) -> DataFrame:
        return materialize(count_by_version(analyse(group), "monitor_name"), "counts")

    def run_or_split(
        step: Callable[[MonitorGroup], DataFrame], group: MonitorGroup
    ) -> list[DataFrame]:
        try:
            return [step(group)] if group else []
        except QUERY_ERRORS as error:
            if len(group) == 1:
                errors[group[0]] = describe_error(error)
                log.error("Monitor %s could not run: %s", group[0], errors[group[0]])
                return []
        return [
            df
            for offset in range(_NUM_SPLITS)
            for df in run_or_split(step, group[offset::_NUM_SPLITS])
        ]

    run_or_split(analyse, tuple(names))
    group_counts = run_or_split(
        count_group, tuple(name for name in names if name not in errors)
    )
    counts = reduce(
        DataFrame.unionByName,
        group_counts or [create_empty_table(spark, _COUNTS_SCHEMA)],
    )
    statuses = (
        {"monitor_name": name, "error_text": errors.get(name)} for name in names
    )
    totals = with_total(
        create_literal_table(spark, statuses, "monitor_name string, error_text string"),
        counts,
        "monitor_name",
    )
    return IsolatedRunResult(
        counts,
        totals.withColumn(
            "total", F.when(F.col("error_text").isNull(), F.col("total"))
        ),
    )


def count_monitors(pageviews: DataFrame, monitors: DataFrame) -> IsolatedRunResult:
    """Run ``count_isolated`` for a ``monitors`` table, keying results by ``monitor_id`` instead of ``monitor_name``.

    Each group reads only the columns it needs, so an unreadable column fails only the monitors that use it.
    """
    rules = {
        str(rule.monitor_id): rule
        for rule in monitors.select("monitor_id", *RULE_FIELDS).collect()
    }

    def tag_pageviews(names: MonitorGroup) -> DataFrame:
        matched = match_rules(pageviews, [rules[name] for name in names])
        return matched.withColumn("monitor_name", F.col("monitor_id").cast("string"))

    def restore_monitor_id(rows: DataFrame) -> DataFrame:
        return rows.select(
            F.col("monitor_name").cast("bigint").alias("monitor_id"), "*"
        ).drop("monitor_name")

    result = count_isolated(pageviews.sparkSession, list(rules), tag_pageviews)
    return IsolatedRunResult(
        restore_monitor_id(result.counts), restore_monitor_id(result.totals)
    )


def describe_error(error: Exception) -> str:
    """Format an error's full message, followed by its chain of causes."""
    cause = (
        error.java_exception
        if isinstance(error, Py4JJavaError)
        else getattr(error, "_origin", None)
    )
    messages = [
        f"{type(error).__name__}: {error}" if cause is None else cause.toString()
    ]
    while cause is not None and (cause := cause.getCause()) is not None:
        messages.append(f"Caused by: {cause.toString()}")
    return "\n".join(messages)
