"""Predicates for monitor rules.

A pageview row *matches* a monitor if its device and path match, and a single A/B test or component event
satisfies both of the rule's conditions for that element type. All comparisons are literal and
case-sensitive, and a null on either side never matches.

``rule`` and ``row`` are accessors that look up a field by name. Both default to column references, for use after
a join; a rule known at planning time supplies literals instead.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from dipwatch.functions.pageviews import has_event

FieldAccessor = Callable[[str], Column]

RULE_FIELDS = (
    "device_text",
    "skip_text",
    "test_text",
    "test_completed",
    "component_type",
    "component_action",
)


def device_matches(rule: FieldAccessor = F.col, row: FieldAccessor = F.col) -> Column:
    """Return whether the device type contains the rule's ``device_text``."""
    return row("device_type").contains(rule("device_text"))


def path_matches(rule: FieldAccessor = F.col, row: FieldAccessor = F.col) -> Column:
    """Return whether the rule has no ``skip_text``, or the path is non-null and does not contain it."""
    return rule("skip_text").isNull() | ~row("path").contains(rule("skip_text"))


def in_scope(rule: FieldAccessor = F.col, row: FieldAccessor = F.col) -> Column:
    """Return whether both the device and path match, without reading the array columns."""
    return device_matches(rule, row) & path_matches(rule, row)


def signal_matches(rule: FieldAccessor = F.col, row: FieldAccessor = F.col) -> Column:
    """Evaluate the full rule against one exploded array element (see ``operators.elements.explode_signals``)."""
    test_matches = (row("completed") == rule("test_completed")) & row(
        "test_name"
    ).contains(rule("test_text"))
    event_matches = (row("event_type") == rule("component_type")) & (
        row("action") == rule("component_action")
    )
    return (
        device_matches(rule, row)
        & (test_matches | event_matches)
        & path_matches(rule, row)
    )


def literal_rule_matches(rule: object) -> Column:
    """Apply ``signal_matches`` with the rule's attributes inlined as literals to enable predicate pushdown."""
    return signal_matches(rule=lambda field: F.lit(getattr(rule, field)))


def same_element_matches() -> Column:
    """Return whether a single A/B test or event in an unexploded pageview row meets both of its conditions."""
    test_matches = F.exists(
        "ab_tests",
        lambda test: (test["completed"] == F.col("test_completed"))
        & test["name"].contains(F.col("test_text")),
    )
    return has_event(F.col("component_type"), F.col("component_action")) | (
        F.col("test_text").isNotNull() & test_matches
    )


def any_elements_match() -> Column:
    """Like ``same_element_matches``, but different elements of the same array may satisfy the two conditions."""
    name_matches = F.exists(
        "ab_tests", lambda test: test["name"].contains(F.col("test_text"))
    )
    completed_matches = F.array_contains("ab_tests.completed", F.col("test_completed"))
    type_matches = F.array_contains(
        "component_events.component.type", F.col("component_type")
    )
    action_matches = F.array_contains(
        "component_events.action", F.col("component_action")
    )
    return (type_matches & action_matches) | (
        F.col("test_text").isNotNull() & completed_matches & name_matches
    )
