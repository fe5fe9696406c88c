"""Rule-based quality filtering that scans the texts once and evaluates policies with bitwise operations.

The ledger holds each document's metrics and one failure bit per rule. A policy is a pair of bitmasks, so applying a
policy, comparing two policies or ablating a rule only scans one integer column. The ledger can be stored like any
other DataFrame. No Python runs on the executors.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dipwatch.llm.expressions import (
    WORD_PATTERN,
    drop_last,
    with_columns_evaluated_once,
    count_matches,
    let,
    extract_matches,
    empty_if_null,
)
from dipwatch.sources.literals import create_literal_table

_POSITION_MASK = (1 << 31) - 1


@dataclass(frozen=True)
class Rule:
    """A SQL predicate on the metrics that flags failing documents. Never change ``bit``: stored ledgers depend on it."""

    bit: int
    name: str
    fails: str


# Most thresholds are the standard ones for web text (Rae et al., "Scaling Language Models", 2021).
RULES = (
    Rule(0, "few_words", "n_words < 50"),
    Rule(1, "repeated_windows", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "many_symbols", "100 * n_symbols > 10 * n_words"),
    Rule(3, "shouting", "100 * n_capital_runs > 40 * n_words"),
    Rule(4, "placeholder_text", "n_placeholders > 0"),
    Rule(5, "many_words", "n_words > 100000"),
    Rule(6, "odd_word_length", "word_chars < 3 * n_words OR word_chars > 10 * n_words"),
    Rule(7, "letterless_words", "100 * n_letterless_words > 20 * n_words"),
    Rule(8, "duplicate_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule(9, "duplicate_line_text", "100 * dup_line_chars > 30 * line_chars"),
    Rule(10, "bullet_list", "100 * n_bullet_lines > 90 * n_lines"),
    Rule(11, "trailing_ellipses", "100 * n_ellipsis_lines > 30 * n_lines"),
    Rule(12, "unfinished_lines", "100 * n_sentence_lines < 12 * n_lines"),
)


def rule_mask(names: Iterable[str], rules: Sequence[Rule] = RULES) -> int:
    """Return the bitmask for the named rules."""
    bits = {rule.name: 1 << rule.bit for rule in rules}
    return sum({bits[name] for name in names})


@dataclass(frozen=True)
class Policy:
    """Rejects a document that fails any ``fatal`` rule or more than ``tolerated`` of the ``minor`` rules."""

    version: int
    fatal: int
    minor: int = 0
    tolerated: int = 0

    def keeps(self, bits: Column) -> Column:
        """Return whether a document with these failure bits passes the policy."""
        return (bits.bitwiseAND(self.fatal) == 0) & (
            F.bit_count(bits.bitwiseAND(self.minor)) <= self.tolerated
        )


_ALL_RULES_MASK = rule_mask(rule.name for rule in RULES)
_JUNK_MASK = rule_mask(["many_symbols", "shouting", "placeholder_text"])

MINIMAL = Policy(1, fatal=rule_mask(["few_words", "repeated_windows"]))
STRICT = Policy(2, fatal=_ALL_RULES_MASK)
BALANCED = Policy(
    3, fatal=MINIMAL.fatal | _JUNK_MASK, minor=_ALL_RULES_MASK, tolerated=1
)


def _filter_repeated_keys(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array whose key occurs more than once."""

    def keep_duplicates(array: Column) -> Column:
        def has_duplicate_key(element: Column, i: Column) -> Column:
            return (key(element) == key(F.get(array, i - 1))) | (
                key(element) == key(F.get(array, i + 1))
            )

        return F.filter(array, has_duplicate_key)

    return let(sorted_array, keep_duplicates)


def count_repeated_words(words: Column, ngram_size: int = 3) -> Column:
    """Count the words covered by an n-gram of ``ngram_size`` words that occurs more than once.

    Each n-gram's hash (high bits) and position (low bits) are packed into an integer. Sorting these yields a small
    set of candidates, and only those are compared as text.
    """

    def get_ngram(pos: Column) -> list[Column]:
        return [F.get(words, pos + offset) for offset in range(ngram_size)]

    starts = drop_last(words, ngram_size - 1)
    packed_hashes = F.transform(
        starts,
        lambda _, pos: F.xxhash64(*get_ngram(pos)).bitwiseAND(~_POSITION_MASK) + pos,
    )
    candidates = _filter_repeated_keys(
        F.sort_array(packed_hashes), lambda packed: packed.bitwiseOR(_POSITION_MASK)
    )
    positions = F.transform(
        candidates, lambda packed: packed.bitwiseAND(_POSITION_MASK).cast("int")
    )
    ngrams = F.transform(
        positions,
        lambda pos: F.struct(
            F.concat_ws(" ", *get_ngram(pos)).alias("text"), pos.alias("at")
        ),
    )
    duplicates = _filter_repeated_keys(
        F.sort_array(ngrams), lambda ngram: ngram["text"]
    )
    covered_positions = F.transform(
        duplicates,
        lambda ngram: F.sequence(ngram["at"], ngram["at"] + (ngram_size - 1)),
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def measure(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the metrics used by the rules. Lines without a word are ignored."""
    words, lines = F.col("words"), F.col("lines")

    def count_chars(strings: Column) -> Column:
        return F.length(F.array_join(strings, ""))

    def count_lines_ending_with(pattern: str) -> Column:
        return F.size(
            F.filter(
                lines,
                lambda line: F.substring(F.rtrim(line, F.lit(" \t\r")), -3, 3).rlike(
                    pattern
                ),
            )
        )

    metrics = {
        "n_words": F.size(words),
        "word_chars": count_chars(words),
        "n_symbols": count_matches("text", "[#*$%&|<>]"),
        "n_repeat_words": count_repeated_words(words),
        "n_capital_runs": count_matches("text", r"\p{Lu}{2,}"),
        "n_letterless_words": F.size(
            F.filter(words, lambda word: ~word.rlike(r"\p{L}"))
        ),
        "n_placeholders": count_matches("text", "(?i)lorem ipsum"),
        "n_lines": F.size(lines),
        "line_chars": count_chars(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "dup_line_chars": count_chars(lines) - count_chars(F.array_distinct(lines)),
        "n_bullet_lines": F.size(
            F.filter(
                lines, lambda line: F.substring(F.ltrim(line), 1, 1).isin("-", "*", "•")
            )
        ),
        "n_ellipsis_lines": count_lines_ending_with(r"(\.\.\.|…)$"),
        "n_sentence_lines": count_lines_ending_with("[.!?\"'”。！？]$"),
    }
    tokenized = with_columns_evaluated_once(
        docs.select("doc_id", empty_if_null("text").alias("text")),
        words=extract_matches("text", WORD_PATTERN),
        lines=F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
    )
    doc_metrics = with_columns_evaluated_once(
        tokenized, **{name: count.cast("long") for name, count in metrics.items()}
    )
    return doc_metrics.select("doc_id", *metrics)


def build_ledger(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each row's ``doc_id``, metrics and ``failure_bits``, computed in one pass without a shuffle.

    All metrics are 0 for null or empty text, so it fails ``few_words``. A text of n words takes O(n log n) time. A
    metric exactly at its threshold passes. Returns one row per input row, including duplicates and rows with a null
    ``doc_id``. Other columns are ignored.
    """
    return mark_failures(measure(docs), rules)


def mark_failures(doc_metrics: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Set ``failure_bits`` from the metrics. Use on a stored ledger to try new thresholds without rereading the texts."""
    bits = [rule.bit for rule in rules]
    if len(set(bits) & set(range(63))) < len(bits):
        raise ValueError("Each rule needs a bit of its own, from 0 to 62")
    failures = (
        F.when(F.expr(rule.fails), 1 << rule.bit).otherwise(0) for rule in rules
    )
    return doc_metrics.withColumn("failure_bits", sum(failures, F.lit(0).cast("long")))


def apply_policy(
    ledger: DataFrame, policy: Policy = BALANCED, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add or overwrite the ledger's ``kept``, ``policy_version`` and comma-separated ``failed_rules`` columns."""
    bits = F.col("failure_bits")
    failed_rules = F.concat_ws(
        ",",
        *(F.when(F.bit_get(bits, F.lit(rule.bit)) == 1, rule.name) for rule in rules)
    )
    policy_columns = {
        "kept": policy.keeps(bits),
        "policy_version": F.lit(policy.version),
        "failed_rules": failed_rules,
    }
    return ledger.withColumns(policy_columns)


def _count_by_failure_bits(ledger: DataFrame, *by: str) -> DataFrame:
    return ledger.groupBy("failure_bits", *by).agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )


def ablate(
    ledger: DataFrame,
    policy: Policy = BALANCED,
    rules: Sequence[Rule] = RULES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Report each rule's failure count and the additional documents and words the policy would keep without it.

    ``always_with`` is the bitmask of other rules that fail whenever this one does, making it redundant. ``by``
    lists additional grouping columns. An empty ledger yields no rows.
    """
    bits = F.col("failure_bits")
    mask = F.expr("shiftleft(1L, bit)")
    other_bits = bits.bitwiseAND(F.bitwise_not(mask))
    fails_rule = bits != other_bits
    is_regained = ~policy.keeps(bits) & policy.keeps(other_bits)

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    per_rule = _count_by_failure_bits(ledger, *by).withColumn(
        "bit", F.explode(F.lit([rule.bit for rule in rules]))
    )
    rule_stats = per_rule.groupBy("bit", *by).agg(
        sum_if("docs", fails_rule).alias("failed_docs"),
        sum_if("docs", is_regained).alias("regained_docs"),
        sum_if("words", is_regained).alias("regained_words"),
        F.bit_and(F.when(fails_rule, other_bits)).alias("always_with"),
    )
    rule_names = create_literal_table(
        ledger.sparkSession, map(asdict, rules), "bit int, name string"
    )
    return rule_names.withColumnRenamed("name", "rule").join(rule_stats, "bit")


def compare_policies(ledger: DataFrame, old: Policy, new: Policy) -> DataFrame:
    """Count ``docs`` and ``words`` for each observed combination of ``kept_before`` and ``kept_after``."""
    bits = F.col("failure_bits")
    grouped = _count_by_failure_bits(ledger).groupBy(
        old.keeps(bits).alias("kept_before"), new.keeps(bits).alias("kept_after")
    )
    return grouped.agg(F.sum("docs").alias("docs"), F.sum("words").alias("words"))
