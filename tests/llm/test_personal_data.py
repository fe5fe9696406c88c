"""Test PII format detection against reference regexes, and pattern bootstrapping. All identifiers are synthetic."""

import hashlib
import random
import re

import pytest

from dipwatch.llm.personal_data import BootstrapConfig, find_personal_data, redact
from dipwatch.llm.queries import personal_data_spans
from dipwatch.operators import skew
from dipwatch.sources.literals import create_literal_table
from tests.compare import values
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_TEXTS, prose


def extract_digits(value):
    return [int(character) for character in value if character in "0123456789"]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}

FRAGMENTS = [
    *"@.+- \n(%_é\U0001f600",
    *(
        "ann",
        "b@example.org",
        "10.0.0.1",
        "256",
        "000000000000255",
        "99999999999",
        "1.2",
        "٣",
    ),
    *("4111 1111 1111 1111", "4111-1111-1111-1112", "+44 (20) 7946-0000", "+1 23"),
]


def test_format_spans_match_reference_regexes(spark, make_corpus):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(1500)]
    texts += [*EDGE_CASE_TEXTS, "a@b.c_d@e.f", f"{LONG_TEXT} last@example.org"]

    def build_expected(doc_id, text):
        spans_by_kind = {
            kind: [
                f"{kind}:{match.start()}:{match.end()}"
                for match in re.finditer(pattern, text or "")
                if is_valid(match[0])
            ]
            for kind, (pattern, is_valid) in REFERENCE_FORMATS.items()
        }
        spans = [span for kind_spans in spans_by_kind.values() for span in kind_spans]
        return (
            doc_id,
            *map(len, spans_by_kind.values()),
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        ), spans

    results = values(personal_data_spans(spark, make_corpus(enumerate(texts))))
    for (*summary, actual_spans), doc in zip(results, enumerate(texts), strict=True):
        expected_summary, expected_spans = build_expected(*doc)
        assert tuple(summary) == expected_summary
        assert [
            span for span in actual_spans.split(",") if span in expected_spans
        ] == expected_spans


def test_long_runs_and_many_spans_do_not_overflow_stack_or_hang(make_docs):
    long_runs = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + " @",
        "1." * 3 + "9" * 300_000,
        "+1" + "(" * 300_000,
    ]
    docs = make_docs(
        enumerate([*long_runs, "x@y" + ".z" * 100_000, "é to a@b.org, " * 20_000])
    )
    redacted_df = redact(docs, find_personal_data(docs))
    assert values(redacted_df, "doc_id", "text") == list(
        enumerate([*long_runs, "<EMAIL>", "é to <EMAIL>, " * 20_000])
    )


def test_redaction_changes_only_detected_spans(make_docs):
    cases = [
        (1, "\U0001f600 a@b.org﻿ and 10.0.0.1", "\U0001f600 <EMAIL>﻿ and <IP>"),
        (1, "same id, no data", "same id, no data"),
        (2, "both +4222222222222 kinds", "both <PHONE> kinds"),
        (None, "password=hunter2hunter2 ok", "password=<SECRET> ok"),
        (3, None, None),
    ] * 2
    docs = make_docs((doc_id, before) for doc_id, before, _ in cases)
    expected = make_docs((doc_id, after) for doc_id, _, after in cases)
    assert values(redact(docs, find_personal_data(docs))) == values(expected)


class TestBootstrapping:
    FIRST = [f"7946 010{number}" for number in range(3)]
    SECOND = "7946 0200"

    @pytest.fixture
    def docs(self, make_docs):
        """Build a corpus where seeds yield the pattern "ring me", whose matches then yield "my mobile".

        "the" also precedes seeds, but has low precision because it precedes many other values too.
        """
        snippets = [
            *(
                f"{prefix} +44 20 7946 000{number}"
                for number in range(5)
                for prefix in ("Ring me:", "the")
            ),
            *(
                f"{prefix} {phone}"
                for phone in self.FIRST
                for prefix in ("ring me:", "my mobile")
            ),
            f"my mobile {self.SECOND}",
            f"unexplained {self.FIRST[0]}",
            "the 1234 5678",
            *["much copied +44 20 7946 0009"] * 30,
            "much copied 8765 4321",
            *(f"member number MB{number}0077" for number in range(4)),
        ]
        return make_docs(
            (seed, f"{prose(seed)} {snippet} {prose(-seed)}")
            for seed, snippet in enumerate(snippets)
        )

    @pytest.mark.parametrize("broadcast_bytes", [skew.BROADCAST_BYTES, -1])
    def test_confidence_propagates_through_only_two_patterns(
        self, docs, monkeypatch, broadcast_bytes
    ):
        monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
        findings = find_personal_data(docs)
        confidences = dict(
            values(
                findings.instances.filter("confidence < 1 AND kind = 'phone'"),
                "value",
                "confidence",
            )
        )
        assert list(confidences) == [*self.FIRST, self.SECOND]
        assert confidences[self.SECOND] < confidences[self.FIRST[0]]
        assert ("before", "my mobile", "phone") in values(
            findings.patterns, "pattern.*", "kind"
        )
        redacted_text = " ".join(
            text for (text,) in values(redact(docs, findings), "text")
        )
        assert set(re.findall(r"\b\d+ \d+", redacted_text)) == {
            "1234 5678",
            "8765 4321",
        }

    def test_custom_seeds_add_new_kind_and_single_pass_expands_one_hop(
        self, spark, docs
    ):
        seeds = [
            {"value": f"MB{number}0077", "kind": "member"} for number in range(3)
        ] + [{"kind": "none"}]
        seeds = create_literal_table(spark, seeds, "value string, kind string")
        findings = find_personal_data(docs, seeds, BootstrapConfig(passes=1))
        discovered = values(
            findings.instances.filter("confidence < 1"), "value", "kind"
        )
        assert discovered == [
            *((phone, "phone") for phone in self.FIRST),
            ("MB30077", "member"),
        ]
