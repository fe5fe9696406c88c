"""Tests for SimHash correctness, the multi-index recall guarantee and detection of injected benchmark items."""

import random
import re

import pytest
from pyspark.sql import functions as F

from dipwatch.llm.corpus import read_benchmark, read_documents
from dipwatch.llm.decontamination import drop_leaks, find_leaks, flag_leaks
from dipwatch.llm.queries import benchmark_leaks
from dipwatch.llm.simhash import (
    LARGEST_WINDOW,
    fingerprint_windows,
    index_keys,
    probe_keys,
)
from dipwatch.operators import skew
from dipwatch.sources.literals import create_literal_table
from tests.compare import values
from tests.llm.corpora import LONG_TEXT, replace_random_words, prose


@pytest.fixture
def make_items(make_docs):
    return lambda items: make_docs(items).withColumnRenamed("doc_id", "item_id")


def test_fingerprint_is_bitwise_majority_and_codegen_stays_under_jit_limit(
    spark, capsys
):
    hashes = [random.Random(seed).getrandbits(64) - 2**63 for seed in range(70)]
    rows = [
        {"hashes": hashes, "start": size % 7, "size": size}
        for size in range(1, LARGEST_WINDOW + 1, 2)
    ]
    windows = fingerprint_windows(
        create_literal_table(spark, rows, "hashes array<long>, start int, size int")
    )
    for start, size, fingerprint in values(windows):
        bit_counts = [
            sum(value >> bit & 1 for value in hashes[start : start + size])
            for bit in range(64)
        ]
        assert fingerprint % 2**64 == sum(
            1 << bit for bit, count in enumerate(bit_counts) if 2 * count > size
        )
    windows.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


@pytest.mark.parametrize("radius", [0, 3, 5, 7, 9])
def test_index_finds_all_fingerprints_within_hamming_radius(spark, radius):
    rng = random.Random(radius)

    def make_pair(pair_id):
        fingerprint = rng.getrandbits(64)
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), radius))
        return {
            "number": pair_id,
            "fingerprint": fingerprint - 2**63,
            "near": (fingerprint ^ flip_mask) - 2**63,
            "size": 5,
        }

    pairs = create_literal_table(
        spark,
        map(make_pair, range(500)),
        "number int, fingerprint long, near long, size int",
    )
    indexed_pairs = pairs.withColumn("indexed", index_keys(radius)).withColumn(
        "fingerprint", F.col("near")
    )
    assert (
        indexed_pairs.filter(F.arrays_overlap("indexed", probe_keys())).count() == 500
    )


@pytest.mark.parametrize(
    ("most_bytes", "index_rows"), [(skew.BROADCAST_BYTES, 1_000_000), (-1, 200_000)]
)
def test_finds_exact_copies_of_any_length_at_any_offset(
    make_docs, make_items, monkeypatch, most_bytes, index_rows
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", most_bytes)
    items = {length: prose(length, length) for length in [*range(7, 85), 300]}
    cases = [(length, offset) for length in items for offset in (0, 1, length % 17 + 2)]
    texts = [
        f"{prose(-1, offset)} {items[length]} {prose(-2, 5 * (offset == 1))}"
        for length, offset in cases
    ]
    leaks = find_leaks(
        make_docs(enumerate(texts)), make_items(items.items()), index_rows=index_rows
    )
    assert values(leaks, "doc_id", "item_id", "similarity") == [
        (doc_id, item_id, 1.0) for doc_id, (item_id, _) in enumerate(cases)
    ]
    assert all(
        abs(first_word - cases[doc_id][1]) <= 4
        for doc_id, first_word in values(leaks, "doc_id", "first_word")
    )


def test_finds_all_copies_with_one_edit_and_most_with_three(make_docs, make_items):
    items = {length: prose(length, length) for length in range(14, 70)}
    one_edit_texts = [
        replace_random_words(item, 1, seed)
        for item in items.values()
        for seed in range(5)
    ]
    three_edit_texts = [
        replace_random_words(items[length], 3, seed)
        for length in range(30, 70)
        for seed in range(5)
    ]
    leaks = find_leaks(
        make_docs(enumerate(one_edit_texts + three_edit_texts)),
        make_items(items.items()),
    )
    assert leaks.filter(f"doc_id < {len(one_edit_texts)}").count() == len(
        one_edit_texts
    )
    assert leaks.filter(f"doc_id >= {len(one_edit_texts)}").count() > 0.9 * len(
        three_edit_texts
    )


def test_finds_edited_copy_with_one_intact_window_at_any_offset(make_docs, make_items):
    words = [f"word{i}" for i in range(60)]
    # Synthetic copy with two edits that leave exactly one 23-word window intact.
    edited_copy = " ".join(
        "changed" if position in (17, 41) else word
        for position, word in enumerate(words)
    )
    docs = make_docs(
        (offset, f"{prose(-1, offset)} {edited_copy} {prose(-2, 5)}")
        for offset in range(16)
    )
    leaks = find_leaks(docs, make_items([(1, " ".join(words))]), radius=0)
    assert values(leaks, "doc_id", "similarity") == [
        (offset, pytest.approx(52 / 58)) for offset in range(16)
    ]


def test_finds_near_duplicates_but_ignores_fragments_and_boilerplate(
    make_docs, make_items
):
    item, template = prose(500, 60), prose(501, 40)
    items = [
        (1, item),
        (1, item),
        (None, prose(502, 30)),
        (2, None),
        (3, ""),
        (4, "is it the"),
    ]
    items += [(10 + i, f"{template} {prose(600 + i, 15)}") for i in range(30)]
    contaminated = [
        (1, f"{LONG_TEXT} {item}"),
        (2, item.upper().replace(" ", " |\n")),
        (3, f"{prose(3)} {replace_random_words(item, 1, 0)} {prose(4)}"),
        (None, prose(502, 30)),
        (5, item),
        (5, item),
        (None, "is it the"),
    ]
    clean = [
        (5, prose(5)),
        (None, "is it not"),
        (6, item[:120]),
        (7, f"{template} {prose(7)}"),
        (8, None),
        (9, LONG_TEXT),
    ]
    docs = make_docs(contaminated + clean)
    leaks = find_leaks(docs, make_items(items))
    assert values(leaks, "doc_id", "item_id") == [
        (None, None),
        (None, 4),
        (1, 1),
        (2, 1),
        (3, 1),
        (5, 1),
    ]
    assert values(leaks.filter("doc_id = 3"), "similarity") == [
        (pytest.approx(55 / 58),)
    ]
    assert values(drop_leaks(docs, leaks)) == values(make_docs(clean))
    assert (
        values(flag_leaks(docs, leaks), "contaminated")
        == [(False,)] * 6 + [(True,)] * 7
    )


@pytest.mark.parametrize("most_bytes", [skew.BROADCAST_BYTES, -1])
def test_finds_items_shorter_than_window_by_full_match(
    make_docs, make_items, monkeypatch, most_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", most_bytes)
    # All items, including the Chinese question, are synthetic test data.
    items = {
        length: " ".join(f"item{length}word{position}" for position in range(length))
        for length in range(1, 7)
    }
    items[7] = "小船每天早上几点出发，傍晚又停在哪里？"
    contaminated = [
        (i, f"{prose(i, i)} {item.upper().replace(' ', ', ')}! {item}")
        for i, item in items.items()
    ]
    clean = [
        (8, items[6].replace("word3", "other")),
        (9, f"{items[1]}s"),
        (10, None),
        (11, "?"),
    ]
    docs = make_docs(contaminated + clean)
    leaks = find_leaks(docs, make_items([*items.items(), (8, "?"), (9, None)]))
    assert values(leaks, "doc_id", "item_id", "first_word", "similarity") == [
        (i, i, i, 1.0) for i in items
    ]
    assert values(drop_leaks(docs, leaks)) == values(make_docs(clean))


def test_sample_corpus_flags_match_substring_search(spark, sample_root):
    def normalize(text):
        return " ".join(["", *re.findall(r"\w+", text.upper()), ""])

    items = [
        normalize(text)
        for (text,) in values(read_benchmark(spark, sample_root), "text")
    ]
    docs = [
        (doc_id, normalize(text))
        for doc_id, text in values(read_documents(spark, sample_root), "doc_id", "text")
    ]
    expected = [
        (doc_id,) for doc_id, text in docs if any(item in text for item in items)
    ]
    assert (
        expected
        and values(benchmark_leaks(spark, sample_root).filter("contaminated"), "doc_id")
        == expected
    )
