"""Tests for quality rule metrics, failure bitmasks, filtering policies and ablations."""

import random
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from dipwatch.llm.corpus import read_labels
from dipwatch.llm.quality_rules import (
    BALANCED,
    MINIMAL,
    RULES,
    STRICT,
    Rule,
    ablate,
    apply_policy,
    build_ledger,
    compare_policies,
    mark_failures,
    rule_mask,
)
from dipwatch.llm.queries import quality_rule_verdicts
from dipwatch.sources.scratch import materialize
from tests.compare import assert_same_rows, get_physical_plan, values
from tests.llm.corpora import EDGE_CASE_TEXTS, prose, run_sql_on_docs

LINES = [prose(seed, 20) for seed in range(5)]

# Synthetic texts that each fail exactly the rules named in their key.
TEXTS_BY_FAILED_RULE = {
    "": prose(0, 50),
    "few_words": prose(0, 49),
    "repeated_windows": f"{prose(0)} {prose(0)}",
    "many_symbols": prose(0).replace(" ", "# "),
    "shouting": prose(0).upper(),
    "placeholder_text": f"Lorem ipsum {prose(0)}",
    "letterless_words": " ".join([*map(str, range(100, 140)), prose(0)]),
    "odd_word_length": " ".join(word * 3 for word in prose(0).split()),
    "duplicate_lines": "\n".join(f"{line}\nMenu." for line in LINES),
    "bullet_list": "\n".join(f"- {line}" for line in LINES),
    "trailing_ellipses": "\n".join(f"{line}.." for line in LINES),
    "bullet_list,unfinished_lines": "\n".join(f"- {line} and" for line in LINES),
}


@pytest.fixture(scope="module")
def ledger(make_docs):
    return materialize(
        build_ledger(make_docs(enumerate(TEXTS_BY_FAILED_RULE.values()))), "ledger"
    )


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_text_metrics_match_reference_sql(spark, sample_root, make_corpus, tables):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("ab#  \n", k=rng.randrange(300))) for _ in range(200)
    ]
    root = (
        sample_root
        if tables == "sample"
        else make_corpus(list(enumerate(EDGE_CASE_TEXTS + random_texts)))
    )
    docs = pq.read_table(f"{root}/documents.parquet", columns=["doc_id", "text"])
    expected = run_sql_on_docs("text_measurements.sql", docs)
    assert_same_rows(quality_rule_verdicts(spark, root).select(*expected[0]), expected)


def test_each_failed_rule_sets_its_own_bit(ledger):
    assert values(apply_policy(ledger), "doc_id", "failed_rules") == list(
        enumerate(TEXTS_BY_FAILED_RULE)
    )


def test_policies_filter_same_failures_differently(ledger):
    def get_rejected(policy):
        return {
            rules
            for (rules,) in values(
                apply_policy(ledger, policy).filter("NOT kept"), "failed_rules"
            )
        }

    assert get_rejected(MINIMAL) == {"few_words", "repeated_windows"}
    extra_rejections = {
        "many_symbols",
        "shouting",
        "placeholder_text",
        "bullet_list,unfinished_lines",
    }
    assert get_rejected(BALANCED) == get_rejected(MINIMAL) | extra_rejections
    assert get_rejected(STRICT) == TEXTS_BY_FAILED_RULE.keys() - {""}
    comparison_df = compare_policies(ledger, MINIMAL, BALANCED).drop("words")
    assert values(comparison_df) == [
        (False, False, 2),
        (True, False, 4),
        (True, True, 6),
    ]


def test_ablation_matches_running_without_the_rule(ledger):
    def count_retained(rules):
        return (
            apply_policy(mark_failures(ledger, rules))
            .filter("kept")
            .selectExpr("count(*)", "sum(n_words)")
            .first()
        )

    num_docs, num_words = count_retained(RULES)
    effects = {effect.rule: effect for effect in ablate(ledger).collect()}
    for rule in RULES:
        effect = effects[rule.name]
        assert count_retained(set(RULES) - {rule}) == (
            num_docs + effect.regained_docs,
            num_words + effect.regained_words,
        )
    assert effects["unfinished_lines"].always_with == rule_mask(["bullet_list"])
    assert effects["bullet_list"].failed_docs == 2
    assert ablate(ledger.limit(0)).isEmpty()


@pytest.mark.parametrize(
    "rules", [[Rule(63, "high", "true")], [RULES[0], replace(RULES[1], bit=0)]]
)
def test_rejects_out_of_range_or_duplicate_bits(ledger, rules):
    with pytest.raises(ValueError, match="a bit of its own"):
        mark_failures(ledger, rules)


def test_verdicts_match_labels_for_documents_passing_minimal_policy(spark, sample_root):
    labelled_df = quality_rule_verdicts(spark, sample_root).join(
        read_labels(spark, sample_root), "doc_id"
    )
    outcomes = set(values(labelled_df, "base_failed", "quality", "kept"))
    assert outcomes == {
        (False, 0, False),
        (False, 1, True),
        (True, 0, False),
        (True, 1, False),
    }


def test_filtering_on_verdict_does_not_shuffle_or_recompute_metrics(odd_docs):
    unfiltered_df = apply_policy(build_ledger(odd_docs))
    plan = get_physical_plan(unfiltered_df.filter("kept"))
    assert "Exchange" not in plan
    assert (
        plan.count("sort_array")
        == get_physical_plan(unfiltered_df).count("sort_array")
        == 2
    )
