"""Test signatures against sequential SuperMinHash, and near-duplicate groups against all-pairs comparison."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dipwatch.llm import components, near_duplicates
from dipwatch.llm.batches import random_bits
from dipwatch.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from dipwatch.llm.queries import near_duplicate_groups
from dipwatch.llm.superminhash import SIGNATURE_SIZE, ShingleSets
from dipwatch.operators import skew
from dipwatch.sources.literals import create_literal_table
from tests.compare import assert_same_rows, values
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    run_sql_on_docs,
)


def make_numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def test_early_stopping_does_not_change_signatures():
    def compute_reference_signature(shingles, size):
        signature = [size << 48] * size
        for shingle in shingles:
            slots = list(range(size))
            bits = random_bits(shingle, np.arange(2 * size)).tolist()
            for rank in range(size):
                swap_index = rank + ((bits[2 * rank] >> 32) * (size - rank) >> 32)
                slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
                signature[slots[rank]] = min(
                    signature[slots[rank]], rank << 48 | bits[2 * rank + 1] >> 16
                )
        return signature

    sets = ShingleSets.of(
        pa.array(
            [None, "one", make_numbered_words(0, 9), "", make_numbered_words(0, 300)]
        ),
        3,
    )
    assert sets.sizes.tolist() == [0, 1, 7, 0, 298]
    assert sets.signatures(32).tolist() == [
        compute_reference_signature(shingles, 32) for shingles in sets.each()
    ]


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    texts = [
        make_numbered_words(1000 * pair + shift, 1000 * pair + shift + 45)
        for pair in range(600)
        for shift in (0, 15)
    ]
    signatures = ShingleSets.of(pa.array(texts), 1).signatures()
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.25 / SIGNATURE_SIZE


@pytest.mark.parametrize("links_per_task", [components.LINKS_PER_TASK, 150])
def test_connected_components_of_shuffled_path_star_and_isolated_edges(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    path = random.Random(0).sample(range(-100, 300), 400)
    edges = [
        *zip(path, path[1:]),
        *((900, leaf) for leaf in range(600, 900)),
        (1001, 1000),
        (1001, 1000),
        (7000, 7000),
    ]
    edges_df = create_literal_table(
        spark, ({"a": a, "b": b} for a, b in edges), "a long, b long"
    )
    groups = {
        -100: range(-100, 300),
        600: range(600, 901),
        1000: [1000, 1001],
        7000: [7000],
    }
    expected = [(node, min_node) for min_node in groups for node in groups[min_node]]
    assert values(components.connected_components(edges_df)) == expected


def test_sample_corpus_groups_match_all_pairs_comparison(spark, sample_root):
    expected = run_sql_on_docs(
        "near_duplicate_groups.sql", pq.read_table(f"{sample_root}/documents.parquet")
    )
    assert_same_rows(near_duplicate_groups(spark, sample_root), expected)


@pytest.mark.parametrize("route", ["small", "large"])
def test_edge_case_groups_match_all_pairs_comparison(make_docs, monkeypatch, route):
    if route == "large":
        monkeypatch.setattr(near_duplicates, "TILE_DOCS", 25)
        monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
        monkeypatch.setattr(skew, "HOT_ROWS", 50)
    texts = [
        *(
            replace_random_words(prose(10, 200), 1 + seed % 6, seed)
            for seed in range(90)
        ),
        *(make_numbered_words(5000 + 7 * step, 5120 + 7 * step) for step in range(40)),
        *(f"{prose(11, 100)} {prose(100 + seed, 3 + seed % 30)}" for seed in range(90)),
        *[prose(12)] * 100,
        *(
            make_numbered_words(0, 102),
            make_numbered_words(0, 87),
            make_numbered_words(200, 302),
            make_numbered_words(200, 286),
        ),
        *(
            "ONE",
            "two WORDS",
            "words two",
            "école",
            "École",
            None,
            "",
            replace_random_words(LONG_TEXT, 500, 0),
        ),
        *EDGE_CASE_TEXTS,
    ]
    docs = list(enumerate(random.Random(0).sample(texts, len(texts))))
    expected = run_sql_on_docs(
        "near_duplicate_groups.sql", documents(docs, clashing=False)
    )
    assert_same_rows(
        group_near_duplicates(make_docs(docs), SimilarityConfig(3, 85)), expected
    )


def test_near_duplicates_and_shared_passages_need_one_comparison_per_document(
    make_docs, monkeypatch
):
    candidate_counts = []
    confirm_links = near_duplicates._confirmed_links

    def confirm_links_spy(members, *args):
        candidate_counts.append(members.count())
        return confirm_links(members, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed_links", confirm_links_spy)
    similar_texts = [
        replace_random_words(prose(0, 300), 2, seed) for seed in range(500)
    ]
    shared_passage_texts = [
        f"{prose(1, 150)} {prose(10 + seed, 80)}" for seed in range(1000)
    ]
    assert (
        group_near_duplicates(
            make_docs(enumerate(similar_texts + shared_passage_texts))
        )
        .filter("kept")
        .count()
        == 1001
    )
    assert sum(candidate_counts) < 1.05 * 1500


@pytest.fixture
def stored_rows(monkeypatch):
    """Record the row count of each materialized intermediate table, keyed by purpose."""
    row_counts = defaultdict(list)
    materialize = near_duplicates.materialize

    def materialize_spy(df, purpose, **options):
        materialized_df = materialize(df, purpose, **options)
        row_counts[purpose].append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(near_duplicates, "materialize", materialize_spy)
    return row_counts


def test_pairs_just_below_threshold_are_not_rechecked_or_joined_on_shingle(
    make_docs, stored_rows
):
    pairs = [
        make_numbered_words(1000 * pair + shift, 1000 * pair + shift + 102)
        for pair in range(20)
        for shift in (0, 10)
    ]
    triple = [
        f"{make_numbered_words(50000, 50902)} {make_numbered_words(start, start + 100)}"
        for start in (60000, 61000, 62000)
    ]
    assert (
        group_near_duplicates(
            make_docs(enumerate(pairs + triple)), SimilarityConfig(3, 85)
        )
        .filter("kept")
        .count()
        == 43
    )
    assert stored_rows["shingles"] == [3000]
    assert max(stored_rows["groups"] + stored_rows["own-shingles"]) < 900


@pytest.mark.parametrize("broadcast_bytes", [skew.BROADCAST_BYTES, -1])
def test_counts_only_shingles_shared_across_components(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(skew, "HOT_ROWS", 3)
    shingles_by_doc = {
        (1, 1): [10, 11, 12, 13],
        (2, 1): [10, 11, 14],
        (3, 1): [10, 12],
        (4, 4): [12, 13, 15],
        (5, 5): [16],
    }
    rows = (
        {
            "doc_id": doc_id,
            "component": component,
            "is_linked": component == 1,
            "shingle": shingle,
        }
        for (doc_id, component), shingles in shingles_by_doc.items()
        for shingle in shingles
    )
    shingles_df = create_literal_table(
        spark, rows, "doc_id long, component long, is_linked boolean, shingle long"
    )
    assert values(near_duplicates._count_cross_component_shingles(shingles_df)) == [
        (1, 2),
        (2, 0),
        (3, 1),
        (4, 2),
        (5, 0),
    ]


def test_transitive_group_spans_duplicate_ids_and_excludes_null_rows(make_docs):
    chain = [
        (step, make_numbered_words(7 * step, 120 + 7 * step)) for step in range(12)
    ]
    duplicate_id_rows = [
        (step, make_numbered_words(1000 * step, 1000 * step + 302))
        for step in range(1, 12)
    ]
    null_or_empty_rows = [(None, chain[3][1]), (20, None), (21, "")]
    groups_df = group_near_duplicates(
        make_docs(chain * 2 + duplicate_id_rows + null_or_empty_rows),
        SimilarityConfig(3, 85),
    )
    expected = [(step, 118, 0, step == 0) for step in range(12)] * 2 + [
        (step, 300, 0, False) for step in range(1, 12)
    ]
    expected += [(None, 118, None, True), (20, 0, 20, True), (21, 0, 21, True)]
    assert Counter(values(groups_df)) == Counter(expected)


def test_deduplication_keeps_one_row_per_group_with_all_columns(make_docs):
    retained_rows = [
        (1, prose(1)),
        (3, prose(3)),
        (5, "a text"),
        (None, prose(1)),
        (7, None),
        (8, None),
        (9, ""),
        (10, ""),
    ]
    duplicate_rows = [
        (2, replace_random_words(prose(1), 1, 0)),
        (3, prose(3)),
        (4, prose(3).replace("ka", "KA")),
        (5, "b text"),
        (6, "b text"),
    ]
    assert values(
        drop_near_duplicates(make_docs(duplicate_rows + retained_rows))
    ) == values(make_docs(retained_rows))
