"""Test the min-cost flow solver against brute force, and the data movement and output files of resharding."""

import itertools
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from dipwatch.llm import resharding
from dipwatch.llm.flows import min_cost_flow
from dipwatch.llm.queries import balanced_shards
from dipwatch.llm.resharding import Layout, moved_bytes, plan_blocks, reshard, row_size
from tests.compare import values
from tests.llm.corpora import EDGE_CASE_DOCS, documents


@pytest.fixture
def make_layout(spark, tmp_path):
    """Return a factory that writes one file per shard with the given number of 100-byte documents.

    The directory name contains characters that need escaping.
    """

    def make(*doc_counts):
        directory = tmp_path / "old shards 100%"
        ids = itertools.count()
        directory.mkdir()
        for shard, count in enumerate(doc_counts):
            pq.write_table(
                documents((next(ids), "é" * 46) for _ in range(count)),
                directory / f"{shard}[a].parquet",
                16,
            )
        return Layout.of_files(spark.read.parquet(str(directory)))

    return make


def get_shard_sizes(spark, layout):
    return dict(
        values(
            layout.read(spark).groupBy("shard").agg(F.sum(row_size(F.col("row.text"))))
        )
    )


@pytest.mark.parametrize("seed", range(60))
def test_min_cost_flow_matches_brute_force_optimum(seed):
    rng = np.random.default_rng(seed)
    supplies = rng.integers(0, 3, 3)
    costs = rng.integers(0, 6, (3, 3))
    capacities = rng.multinomial(supplies.sum() + seed % 3, [1 / 3] * 3)
    flow = min_cost_flow(supplies, capacities, costs)
    assert (
        (flow >= 0).all()
        and (flow.sum(axis=1) == supplies).all()
        and (flow.sum(axis=0) <= capacities).all()
    )
    sources = np.repeat(range(3), supplies)
    assignments = (
        np.array(sinks, int)
        for sinks in itertools.product(range(3), repeat=len(sources))
    )
    feasible = (
        sinks
        for sinks in assignments
        if (np.bincount(sinks, minlength=3) <= capacities).all()
    )
    assert (flow * costs).sum() == min(
        costs[sources, sinks].sum() for sinks in feasible
    )


@pytest.mark.parametrize(("old", "new"), [(50_000, 24), (1_500, 2_000)])
def test_min_cost_flow_moves_only_surplus_with_many_shards(old, new):
    supplies = np.random.default_rng(0).integers(0, 10**9, old)
    capacities = np.full(new, supplies.sum() // new + 1)
    flow = min_cost_flow(
        supplies, capacities, moved_bytes(np.arange(old)[:, None], np.arange(new))
    )
    assert (flow.sum(axis=1) == supplies).all() and (
        flow.sum(axis=0) <= capacities
    ).all()
    assert flow.trace() == np.minimum(supplies[:new], capacities[:old]).sum()


def test_reshard_moves_only_surplus_and_reuses_unaffected_files(
    spark, make_layout, tmp_path, monkeypatch
):
    monkeypatch.setattr(resharding, "RUN_ROWS", 7)
    old_layout = make_layout(20, 130, 50)
    assert values(
        plan_blocks(spark, old_layout, 4).filter("old != new"), "old", "new", "bytes"
    ) == [(1, 0, 3000), (1, 3, 5000)]
    new_layout = reshard(spark, old_layout, 4, f"{tmp_path}/four")
    assert get_shard_sizes(spark, new_layout) == dict.fromkeys(range(4), 5000)
    assert set(old_layout.files) & set(new_layout.files) == {
        old_layout.files[0],
        old_layout.files[2],
    }
    assert get_shard_sizes(spark, old_layout) == {0: 2000, 1: 13000, 2: 5000}

    assert reshard(spark, new_layout, 4, f"{tmp_path}/unchanged") == new_layout
    two_shard_layout = reshard(
        spark, Layout.load(spark, f"{tmp_path}/four"), [4000, 16000], f"{tmp_path}/two"
    )
    assert get_shard_sizes(spark, two_shard_layout) == {0: 4000, 1: 16000}
    assert values(two_shard_layout.read(spark), "row.doc_id") == list(zip(range(200)))
    slots = [
        (shard, slot) for shard, count in enumerate((40, 160)) for slot in range(count)
    ]
    assert values(two_shard_layout.read(spark), "shard", "slot") == slots


@pytest.mark.parametrize("counts", [[10] * 23, [7] * 40])
def test_small_transfers_do_not_accumulate_rounding_error(spark, make_layout, counts):
    sizes = [
        size
        for _, size in values(
            plan_blocks(spark, make_layout(*counts), 24).groupBy("new").sum("bytes")
        )
    ]
    assert (len(sizes), sum(sizes), max(sizes) - min(sizes)) == (
        24,
        100 * sum(counts),
        100,
    )


def test_custom_costs_keep_transfers_within_region(spark, make_layout):
    def get_transfer_cost(old_shard, new_shard):
        return np.where(
            old_shard == new_shard, 0, np.where(old_shard + new_shard == 3, 1, 10)
        )

    blocks_df = plan_blocks(spark, make_layout(20, 20), 4, get_transfer_cost)
    assert values(blocks_df.filter("old != new"), "old", "new") == [(0, 3), (1, 2)]


def test_rejects_insufficient_capacity_and_existing_output_path(
    spark, make_layout, output
):
    layout = make_layout(10)
    with pytest.raises(ValueError, match="can't hold 1000"):
        reshard(spark, layout, [400, 400], output)
    reshard(spark, layout, 2, output)
    with pytest.raises(AnalysisException, match="already exists"):
        reshard(spark, layout, 3, output)


def test_preserves_edge_case_rows_and_columns_with_conflicting_names(
    spark, odd_docs, output
):
    assert values(
        reshard(spark, Layout.of_files(odd_docs), 24, output).read(spark), "row.*"
    ) == values(odd_docs)
    assert odd_docs.count() == len(EDGE_CASE_DOCS)


def test_sample_corpus_is_balanced_to_within_one_document(spark, sample_root):
    assignments = balanced_shards(spark, sample_root).collect()
    sizes = Counter()
    counts = Counter(row.shard for row in assignments)
    for row in assignments:
        sizes[row.shard] += row.size
    assert sorted(sizes) == list(range(24))
    assert max(abs(size - sizes.total() / 24) for size in sizes.values()) <= max(
        row.size for row in assignments
    )
    assert {(row.shard, row.slot) for row in assignments} == {
        (shard, slot) for shard in counts for slot in range(counts[shard])
    }
