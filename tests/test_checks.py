"""Tests for threshold checks and their message formatting."""

from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from dipwatch.functions.alerts import alert_target
from dipwatch.functions.checks import (
    check_message,
    describe_change,
    describe_result,
    passes,
    percentage_change,
)


@pytest.fixture
def evaluate(spark):
    return lambda expression: spark.range(1).select(expression).first()[0]


@pytest.mark.parametrize(
    ("actual", "expected", "change"),
    [
        (110, 100, 0.1),
        (90, 100, -0.1),
        (100, 100, 0),
        (0, 100, -1),
        (201, 200, 0),
        (39, 200, -0.8),
        (85, 200, -0.58),
    ],
)
def test_percentage_change(evaluate, actual, expected, change):
    assert evaluate(percentage_change(F.lit(actual), F.lit(expected))) == change


@pytest.mark.parametrize(
    ("change", "words"),
    [
        (0.1, "10% above the threshold"),
        (-0.1, "10% below the threshold"),
        (0.0, "Threshold was met exactly"),
        (14284.71, "1,428,471% above the threshold"),
    ],
)
def test_describe_change(evaluate, change, words):
    assert evaluate(describe_change(F.lit(change))) == words


def test_describe_result_matches_decimal_arithmetic(spark):
    pairs_df = spark.range(1500).select(
        F.explode(F.array("id", F.col("id") * 7_654_321_987)).alias("actual"),
        F.explode(F.lit([1, 7, 40, 200, 1000, 2**31 - 1])).alias("expected"),
    )
    for actual, expected, description in pairs_df.select(
        "*", describe_result(F.col("actual"), F.col("expected"))
    ).collect():
        percent = int(
            Decimal(repr(actual / expected - 1)).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
            * 100
        )
        direction = "above" if percent > 0 else "below"
        change_text = (
            f"{abs(percent):,}% {direction} the threshold"
            if percent
            else "Threshold was met exactly"
        )
        assert (
            description
            == f"Actual impressions: {actual} | Expected impressions: {expected} | Percentage: {change_text}"
        )


def test_check_fails_when_total_equals_threshold(evaluate):
    assert [evaluate(passes(F.lit(total), F.lit(13))) for total in (12, 13, 14)] == [
        False,
        False,
        True,
    ]


def test_failure_message_lists_only_failed_checks_in_order(evaluate):
    assert evaluate(check_message(F.lit(75), F.lit([100, 5, 0, 75]))).split("\n") == [
        "The following checks failed:",
        "",
        "TotalImpressionsIsGreaterThan: Actual impressions: 75 | Expected impressions: 100"
        " | Percentage: 25% below the threshold",
        "TotalImpressionsIsGreaterThan: Actual impressions: 75 | Expected impressions: 75"
        " | Percentage: Threshold was met exactly",
    ]


def test_summary_has_no_heading_and_is_empty_without_checks(evaluate):
    assert evaluate(check_message(F.lit(16), F.lit([10]))) == (
        "TotalImpressionsIsGreaterThan: Actual impressions: 16 | Expected impressions: 10"
        " | Percentage: 60% above the threshold"
    )
    assert evaluate(check_message(F.lit(16), F.lit([-1]))) == ""


def test_routes_only_production_alerts_to_platform_team(evaluate):
    targets = [
        evaluate(alert_target(F.lit(stage), F.lit("ios")))
        for stage in ("PROD", "prod", "CODE", None)
    ]
    assert targets == ["ios", "testing-alerts", "testing-alerts", "testing-alerts"]
