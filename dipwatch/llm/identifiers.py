"""Column expressions that detect, locate and mask personal identifiers (PII) by their format.

Offsets are zero-based code point positions with exclusive ends. The patterns are possessive and match only from the
start of a run of letters or digits, so they take linear time and constant stack space regardless of its length.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from dipwatch.llm.expressions import let, extract_matches, prefix_scan

SPANS_TYPE = "array<struct<start int, end int, kind string>>"

# The digit sums of 2 * 0 to 2 * 9, for the Luhn check.
_LUHN_DOUBLED = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, i: Column) -> Column:
        return F.when(i % 2 == 0, digit.cast("int")).otherwise(
            F.lit(_LUHN_DOUBLED)[digit.cast("int")]
        )

    terms = F.transform(extract_matches(F.reverse(value), "[0-9]"), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.length(_digits(value)).between(13, 19) & (checksum % 10 == 0)


def _is_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(9, 15)


@dataclass(frozen=True)
class IdentifierFormat:
    """Detection rule for one ``kind`` of identifier: a regex ``pattern`` and a ``valid`` check on each match."""

    kind: str
    pattern: str
    valid: Callable[[Column], Column] = F.isnotnull


FORMATS = (
    IdentifierFormat(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    IdentifierFormat(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address
    ),
    IdentifierFormat("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    IdentifierFormat("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
)
KINDS = tuple(fmt.kind for fmt in FORMATS)


def may_contain_identifier(text: Column) -> Column:
    """Check for a digit or ``@``, as a cheap prefilter that lets most texts skip the full patterns."""
    return text.rlike("[0-9@]")


def locate_matches(text: Column, pattern: str) -> Column:
    """Return each match's ``start``, ``end`` and ``value``, with the unmatched text ``before`` and ``after`` it."""

    def add_offsets(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]

        def build_match(end: Column, i: Column) -> Column:
            bounds = (end - F.length(values[i])).alias("start"), end.alias("end")
            return F.struct(
                *bounds,
                values[i].alias("value"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            )

        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(prefix_scan(lengths, operator.add), build_match)

    def with_gaps(values: Column) -> Column:
        return F.struct(
            values.alias("values"),
            F.when(F.size(values) > 0, F.split(text, pattern)).alias("gaps"),
        )

    return let(let(extract_matches(text, pattern), with_gaps), add_offsets)


def span(match: Column, kind: Column) -> Column:
    """Build one element of a ``SPANS_TYPE`` array from a match."""
    return F.struct(
        match["start"].alias("start"), match["end"].alias("end"), kind.alias("kind")
    )


def find_format_spans(text: Column) -> Column:
    """Return the spans of all ``FORMATS``, ordered by kind and then start. Invalid matches are dropped, not retried."""

    def find_spans(fmt: IdentifierFormat) -> Column:
        valid_matches = F.filter(
            locate_matches(text, fmt.pattern), lambda match: fmt.valid(match["value"])
        )
        return F.transform(valid_matches, lambda match: span(match, F.lit(fmt.kind)))

    return F.when(
        may_contain_identifier(text), F.concat(*map(find_spans, FORMATS))
    ).otherwise(F.array().cast(SPANS_TYPE))


def kind_by_format(value: Column) -> Column:
    """Return the kind of the first format that fully matches and validates the value, or null."""
    kinds = (
        F.when(value.rlike(rf"\A(?:{fmt.pattern})\z") & fmt.valid(value), fmt.kind)
        for fmt in FORMATS
    )
    return F.coalesce(*kinds)


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a tag such as ``<EMAIL>``. Overlapping spans are merged under the first span's tag."""

    def build_masked_text(parts: Column) -> Column:
        utf32_text = parts["wide"]
        sorted_spans = parts["ordered"]
        max_ends = parts["covered"]

        def slice_text(start: Column, end: Column) -> Column:
            # Prepend a dot so the decoder doesn't treat a leading U+FEFF as a byte order mark.
            prefixed = F.concat(
                F.encode(F.lit("."), "UTF-32"),
                F.substring(utf32_text, 4 * start + 1, 4 * (end - start)),
            )
            return F.substr(F.decode(prefixed, "UTF-32"), F.lit(2))

        def mask_segment(current_span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            tag = F.concat(F.lit("<"), F.upper(current_span["kind"]), F.lit(">"))
            return F.when(
                current_span["start"] >= prev_end,
                F.concat(slice_text(prev_end, current_span["start"]), tag),
            )

        return F.concat(
            F.array_join(F.transform(sorted_spans, mask_segment), ""),
            F.substr(text, F.element_at(max_ends, -1) + 1),
        )

    # UTF-32 allows constant-time indexing; with UTF-8, every slice would scan the text from the start.
    prepared = F.struct(
        F.encode(F.make_valid_utf8(text), "UTF-32").alias("wide"),
        F.sort_array(spans).alias("ordered"),
        prefix_scan(F.sort_array(spans)["end"], F.greatest).alias("covered"),
    )
    return F.when(F.size(spans) > 0, let(prepared, build_masked_text)).otherwise(text)
