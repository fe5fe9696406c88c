"""Threshold checks and their result messages.

Each positive element of a monitor's ``thresholds`` array defines one check.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed wording of check messages; recipients' mail filters depend on it.
CHECK_NAME = "TotalImpressionsIsGreaterThan"
FAILURE_HEADING = "The following checks failed:\n\n"
RESULT_FORMAT = "Actual impressions: %s | Expected impressions: %s | Percentage: %s"
ABOVE = "% above the threshold"
BELOW = "% below the threshold"
MET_EXACTLY = "Threshold was met exactly"
SUCCESS_FORMAT = (
    "Monitoring ran successfully for %s on %s. No problems were detected.\n%s."
)


def passes(actual: Column, expected: Column) -> Column:
    """A check passes only if the total exceeds the threshold; equalling it fails."""
    return actual > expected


def active_thresholds(thresholds: Column | str) -> Column:
    """Return the positive thresholds, preserving order and duplicates."""
    return F.filter(thresholds, lambda threshold: threshold > 0)


def failed_thresholds(total: Column, thresholds: Column | str) -> Column:
    """Return the active thresholds that the total does not exceed, preserving order."""
    return F.filter(
        active_thresholds(thresholds), lambda threshold: ~passes(total, threshold)
    )


def failed_checks(total: Column, thresholds: Column | str) -> Column:
    """Count the checks that the total fails."""
    return F.array_size(failed_thresholds(total, thresholds)).cast("bigint")


def percentage_change(actual: Column, expected: Column) -> Column:
    """Return ``actual / expected - 1`` rounded to two decimal places, with ties away from zero.

    Rounding uses the double's decimal representation: 201 against 200 gives 0.00499..., which rounds to 0.00.
    """
    return F.round(actual.cast("double") / expected.cast("double") - 1, 2)


def describe_change(change: Column) -> Column:
    """Format a percentage change. A change rounded to zero yields ``MET_EXACTLY`` whether or not the check passed."""
    percent = F.format_number(F.abs(change) * 100, 0)
    return (
        F.when(change > 0, F.concat(percent, F.lit(ABOVE)))
        .when(change < 0, F.concat(percent, F.lit(BELOW)))
        .when(change == 0, MET_EXACTLY)
    )


def describe_result(actual: Column, expected: Column) -> Column:
    """Format the result of a single check, or return null if ``actual`` is null."""
    change = describe_change(percentage_change(actual, expected))
    return F.when(
        actual.isNotNull(), F.format_string(RESULT_FORMAT, actual, expected, change)
    )


def check_message(total: Column, thresholds: Column | str) -> Column:
    """Build a message with a heading and one line per failed check, or just one line per check if none failed."""

    def format_checks(checks: Column) -> Column:
        lines = F.transform(
            checks,
            lambda t: F.concat(F.lit(f"{CHECK_NAME}: "), describe_result(total, t)),
        )
        return F.array_join(lines, "\n")

    failed = failed_thresholds(total, thresholds)
    return F.when(
        F.array_size(failed) > 0,
        F.concat(F.lit(FAILURE_HEADING), format_checks(failed)),
    ).otherwise(format_checks(active_thresholds(thresholds)))


def success_report(total: Column, thresholds: Column | str) -> Column:
    """Build the message reported for the row's feature and platform when all checks pass."""
    return F.format_string(
        SUCCESS_FORMAT, "feature_id", "platform_id", check_message(total, thresholds)
    )
