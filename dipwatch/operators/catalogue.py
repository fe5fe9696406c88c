"""Lookups and validation for the catalogue of features, platforms and monitors."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from dipwatch.functions.checks import active_thresholds
from dipwatch.settings import PLATFORMS

PAIR = ["feature_id", "platform_id"]


class UnknownMonitorError(ValueError):
    """Raised when the catalogue has no runnable monitor for the requested feature and platform."""


def explode_feature_platforms(features: DataFrame) -> DataFrame:
    """Return one row per feature and distinct platform, with ``list_no`` and the platform's index as ``place``."""
    platforms = F.array_distinct(
        F.array_compact(F.coalesce("platforms", F.lit(list(PLATFORMS))))
    )
    return features.select(
        "feature_id", "list_no", F.posexplode(platforms).alias("place", "platform_id")
    )


def active_monitors(monitors: DataFrame) -> DataFrame:
    """Deduplicate monitors by feature and platform, keeping the lowest ``monitor_id``."""
    other_monitors = monitors.select(
        *(F.col(name).alias(f"rival_{name}") for name in (*PAIR, "monitor_id"))
    )
    same_pair = [F.col(name) == F.col(f"rival_{name}") for name in PAIR]
    return monitors.join(
        other_monitors,
        [*same_pair, F.col("rival_monitor_id") < F.col("monitor_id")],
        "left_anti",
    )


def duplicate_monitors(monitors: DataFrame) -> DataFrame:
    """Return the feature, platform and ``monitor_id`` of each inactive duplicate, with ``problem`` set to 'not_run'."""
    duplicates = monitors.join(
        active_monitors(monitors).select("monitor_id"), "monitor_id", "left_anti"
    )
    return duplicates.select(*PAIR, F.lit("not_run").alias("problem"), "monitor_id")


def scheduled_pairs(features: DataFrame, monitors: DataFrame) -> DataFrame:
    """Return the scheduled feature-platform pairs with their active monitor's columns, null if there is none."""
    return explode_feature_platforms(features).join(
        active_monitors(monitors), PAIR, "left"
    )


def scheduled_monitors(features: DataFrame, monitors: DataFrame) -> DataFrame:
    """Return the active monitors whose feature-platform pair is listed in ``features``."""
    return active_monitors(monitors).join(
        explode_feature_platforms(features), PAIR, "left_semi"
    )


def filter_by_ids(rows: DataFrame, **ids: str | None) -> DataFrame:
    """Filter rows by the given ids, such as ``feature_id="appeal_card"``. Ids set to None are ignored."""
    for column, value in ids.items():
        if value is not None:
            rows = rows.filter(F.col(column) == value)
    return rows


def catalogue_problems(features: DataFrame, monitors: DataFrame) -> DataFrame:
    """Return one row per feature, platform and ``problem`` that would fail a run or make a monitor ineffective."""
    pairs = (
        explode_feature_platforms(features)
        .join(monitors, PAIR, "full")
        .join(
            features.select("feature_id", F.lit(True).alias("known")),
            "feature_id",
            "left",
        )
    )
    has_monitor, is_scheduled, is_known_feature = (
        F.col(name).isNotNull() for name in ("monitor_id", "place", "known")
    )
    has_rule = (
        F.col("test_text").isNotNull() & F.col("test_completed").isNotNull()
    ) | (F.col("component_type").isNotNull() & F.col("component_action").isNotNull())
    num_checks = F.array_size(active_thresholds("thresholds"))
    problem_conditions = {
        "unknown_platform": ~F.col("platform_id").isin(*PLATFORMS),
        "no_monitor": ~has_monitor,
        "unknown_feature": ~is_known_feature,
        "not_scheduled": is_known_feature & ~is_scheduled,
        "no_rule": has_monitor & ~has_rule,
        "no_checks": num_checks == 0,
        "bad_threshold": num_checks < F.array_size("thresholds"),
    }
    problems = F.array_compact(
        F.array(
            *(
                F.when(condition, problem)
                for problem, condition in problem_conditions.items()
            )
        )
    )
    return pairs.select(*PAIR, F.explode(problems).alias("problem")).distinct()


def find_monitors(
    features: DataFrame, monitors: DataFrame, feature_id: str, platform_id: str
) -> list[Row]:
    """Return the monitors for a feature-platform pair, with the active one first.

    Raises ``UnknownMonitorError`` if the pair is unknown, isn't scheduled or has no monitor.
    """
    if platform_id not in PLATFORMS:
        raise UnknownMonitorError(
            f"Unknown platform {platform_id!r}; valid platforms: {', '.join(PLATFORMS)}"
        )
    feature = filter_by_ids(features, feature_id=feature_id)
    supported_platforms = [
        pair.platform_id for pair in explode_feature_platforms(feature).collect()
    ]
    if platform_id not in supported_platforms:
        if feature.isEmpty():
            valid_features = ", ".join(
                row.feature_id
                for row in features.orderBy("list_no", "feature_id").collect()
            )
            raise UnknownMonitorError(
                f"Unknown feature {feature_id!r}; valid features: {valid_features}"
            )
        raise UnknownMonitorError(
            f"Feature {feature_id!r} is not monitored on {platform_id}; "
            f"the features table lists: {', '.join(supported_platforms) or 'no platform'}"
        )
    matches = filter_by_ids(
        monitors, feature_id=feature_id, platform_id=platform_id
    ).collect()
    if not matches:
        raise UnknownMonitorError(
            f"The monitors table has no row for {feature_id!r} on {platform_id}"
        )
    return sorted(matches, key=lambda monitor: monitor.monitor_id)
