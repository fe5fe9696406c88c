"""Row-level column expressions for pageviews."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Component actions, in typical lifecycle order. A view counts as an impression.
INSERT = "INSERT"
VIEW = "VIEW"
CLICK = "CLICK"

# The component type that asks readers for support, and the substring that identifies audio paths.
EPIC = "APP_EPIC"
AUDIO = ".mp3"


def event_pairs() -> Column:
    """Project the row's component events to ``(component_type, action)`` structs, preserving order."""
    events = F.col("component_events")
    return F.arrays_zip(
        events["component"]["type"].alias("component_type"),
        events["action"].alias("action"),
    )


def event_pair(component_type: Column, action: Column) -> Column:
    """Build a ``(component_type, action)`` struct to match against ``event_pairs``."""
    return F.struct(component_type.alias("component_type"), action.alias("action"))


def has_event(component_type: Column, action: Column) -> Column:
    """Return whether any event has both the given type and action. Never null; false if either argument is null."""
    found = F.array_contains(event_pairs(), event_pair(component_type, action))
    return (
        component_type.isNotNull()
        & action.isNotNull()
        & F.coalesce(found, F.lit(False))
    )


def has_epic_view() -> Column:
    """Return whether the row has a view event for the epic component. Never null."""
    return has_event(F.lit(EPIC), F.lit(VIEW))


def viewed_types() -> Column:
    """Return the distinct component types with a view event, or null if ``component_events`` is null."""
    views = F.filter(
        "component_events",
        lambda e: (e["action"] == VIEW) & e["component"]["type"].isNotNull(),
    )
    return F.array_distinct(views["component"]["type"])


def page_path() -> Column:
    """Return the row's path without its query string."""
    return F.substring_index("path", "?", 1)


def normalize_text(text: Column | str) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters only."""
    trimmed = F.trim(text)
    is_ascii = F.octet_length(text) == F.length(text)
    # ``lower`` is much faster than ``translate`` and gives the same result for ASCII text.
    return F.when(is_ascii, F.lower(trimmed)).otherwise(
        F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    )
