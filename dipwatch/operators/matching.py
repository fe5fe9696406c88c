"""Match pageviews to the monitors in a catalogue table.

All monitors share one scan, and an equi-join pairs each array element with its candidate rules only. The join
key has very low cardinality, so the catalogue is broadcast if it passes a size check and salted otherwise.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dipwatch.functions.pageviews import normalize_text
from dipwatch.functions.rules import (
    RULE_FIELDS,
    in_scope,
    literal_rule_matches,
    same_element_matches,
    signal_matches,
)
from dipwatch.operators.elements import explode_signals
from dipwatch.operators.substrings import INLINE_LIMIT
from dipwatch.sources import schemas
from dipwatch.sources.literals import create_literal_table

BROADCAST_RULES = 10_000
_NUM_SALTS = 256

# Maps each optional pageview column to the rule field that requires it when set.
_OPTIONAL_COLUMNS = {
    "path": "skip_text",
    "ab_tests": "test_text",
    "component_events": "component_type",
}

_LOOSE_SIGNAL_COLUMNS = ("test_name", "event_type", "action")
_LOOSE_RULE_COLUMNS = ("device_text", "test_text", "component_type", "component_action")


def drop_null_pageview_ids(pageviews: DataFrame) -> DataFrame:
    """Drop rows with a null pageview id, since they cannot count as impressions."""
    return pageviews.filter(F.col("page_view_id").isNotNull())


def prune_for_rules(pageviews: DataFrame, rules: Sequence) -> DataFrame:
    """Filter to the rules' devices and replace columns that no rule needs with nulls, so they aren't read."""
    schema = StructType.fromDDL(schemas.MONITORED_FIELDS)
    unused_cols = (
        name
        for name, field in _OPTIONAL_COLUMNS.items()
        if all(getattr(rule, field) is None for rule in rules)
    )
    null_cols = {name: F.lit(None).cast(schema[name].dataType) for name in unused_cols}
    return _filter_by_devices(pageviews, rules).withColumns(null_cols)


def _filter_by_devices(pageviews: DataFrame, rules: Sequence | None) -> DataFrame:
    device_texts = sorted({rule.device_text for rule in rules or ()} - {None})
    if not 0 < len(device_texts) <= INLINE_LIMIT:
        return pageviews
    return pageviews.filter(
        reduce(or_, map(F.col("device_type").contains, device_texts))
    )


def _collect_rules_if_small(monitors: DataFrame) -> list[Row] | None:
    rules = monitors.select("monitor_id", *RULE_FIELDS).take(BROADCAST_RULES + 1)
    return rules if len(rules) <= BROADCAST_RULES else None


def _join_on_rule_key(
    rows: DataFrame, rules: DataFrame, use_broadcast: bool
) -> DataFrame:
    if use_broadcast:
        return rows.join(F.broadcast(rules), "rule_key")
    salted_rows = rows.withColumn(
        "salt", F.pmod(F.hash("page_view_id", "received_at"), F.lit(_NUM_SALTS))
    )
    replicated_rules = rules.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
    )
    return salted_rows.join(replicated_rules, ["rule_key", "salt"]).drop("salt")


def _join_rules(
    elements: DataFrame, rules: DataFrame, use_broadcast: bool
) -> DataFrame:
    # The join key covers the rule fields that are compared for equality. ``xxhash64`` skips nulls, so an element
    # hashes to a rule's test key or component key, depending on its kind. ``signal_matches`` does the exact check.
    rule_keys = F.array(
        F.xxhash64("test_completed"), F.xxhash64("component_type", "component_action")
    )
    keyed = elements.withColumn(
        "rule_key", F.xxhash64("completed", "event_type", "action")
    )
    return _join_on_rule_key(
        keyed, rules.withColumn("rule_key", F.explode(rule_keys)), use_broadcast
    ).filter(signal_matches())


def match_monitors(pageviews: DataFrame, monitors: DataFrame) -> DataFrame:
    """Return pageview rows with the ``monitor_id`` they match, once per matching element.

    The duplicates don't affect distinct counts; to count rows use ``get_matching_records``. Streaming input is
    supported, but a query picks up catalogue changes only on restart.
    """
    collected_rules = _collect_rules_if_small(monitors)
    elements = explode_signals(_filter_by_devices(pageviews, collected_rules))
    return _join_rules(
        elements,
        monitors.select("monitor_id", *RULE_FIELDS),
        collected_rules is not None,
    )


def match_rules(pageviews: DataFrame, rules: Sequence[Row]) -> DataFrame:
    """Like ``match_monitors``, but take collected ``monitors`` rows and read only the columns they need."""
    monitors = create_literal_table(
        pageviews.sparkSession,
        map(Row.asDict, rules),
        schemas.TABLE_SCHEMAS["monitors"],
    )
    elements = explode_signals(prune_for_rules(pageviews, rules))
    return _join_rules(
        elements,
        monitors.select("monitor_id", *RULE_FIELDS),
        len(rules) <= BROADCAST_RULES,
    )


def match_single_rule(pageviews: DataFrame, rule: object) -> DataFrame:
    """Return pageview rows once per element that matches a single literal rule, without a join."""
    return explode_signals(prune_for_rules(pageviews, [rule])).filter(
        literal_rule_matches(rule)
    )


def _normalize_text_columns(rows: DataFrame, *columns: str) -> DataFrame:
    originals = {f"exact_{name}": F.col(name) for name in columns}
    return rows.withColumns(
        originals | {name: normalize_text(name) for name in columns}
    )


def match_monitors_loosely(pageviews: DataFrame, monitors: DataFrame) -> DataFrame:
    """Like ``match_monitors``, but ignore case and padding; ``strict`` flags rows that match without normalization."""
    elements = _normalize_text_columns(
        explode_signals(_normalize_text_columns(pageviews, "device_type")),
        *_LOOSE_SIGNAL_COLUMNS,
    )
    rules = _normalize_text_columns(
        monitors.select("monitor_id", *RULE_FIELDS), *_LOOSE_RULE_COLUMNS
    )
    joined = _join_rules(elements, rules, _collect_rules_if_small(monitors) is not None)

    def get_original_column(name: str) -> Column:
        return F.col(f"exact_{name}" if f"exact_{name}" in joined.columns else name)

    return joined.withColumn(
        "strict",
        F.coalesce(
            signal_matches(get_original_column, get_original_column), F.lit(False)
        ),
    )


def get_candidate_records(pageviews: DataFrame, monitors: DataFrame) -> DataFrame:
    """Join unexploded pageview rows to their candidate rules, at most once per row and monitor.

    A candidate passes the device and path conditions. It also has the rule's component type somewhere in its
    events, or the rule's test text and ``completed`` value somewhere in its experiments.
    """
    completed_values = F.coalesce(
        F.col("ab_tests.completed").cast("array<string>"), F.array()
    )
    row_keys = F.array_union(
        completed_values, F.coalesce("component_events.component.type", F.array())
    )
    test_key = F.col("test_completed").cast("string")
    rule_keys = F.array_distinct(F.array(test_key, "component_type"))
    rules = monitors.select(
        "monitor_id", *RULE_FIELDS, F.explode(rule_keys).alias("rule_key")
    )
    # A rule with both test and component conditions can join a row on two keys; keep only the test key match.
    is_duplicate_match = (F.col("rule_key") != test_key) & F.array_contains(
        "row_keys", test_key
    )
    is_candidate = F.col("component_type").isNotNull() | F.col("test_names").contains(
        F.col("test_text")
    )
    collected_rules = _collect_rules_if_small(monitors)
    keyed = (
        _filter_by_devices(pageviews, collected_rules)
        .withColumns(
            {"row_keys": row_keys, "test_names": F.concat_ws(" ", "ab_tests.name")}
        )
        .withColumn("rule_key", F.explode_outer("row_keys"))
    )
    return _join_on_rule_key(keyed, rules, collected_rules is not None).filter(
        in_scope() & is_candidate & ~is_duplicate_match.eqNullSafe(True)
    )


def get_matching_records(pageviews: DataFrame, monitors: DataFrame) -> DataFrame:
    """Return each pageview row exactly once per ``monitor_id`` that it matches."""
    # A filter would be pushed into the join condition, where its lambda would disable codegen for the join.
    matched_id = F.explode(F.when(same_element_matches(), F.array("monitor_id")))
    return get_candidate_records(pageviews, monitors).select(
        *pageviews.columns, matched_id.alias("monitor_id")
    )
