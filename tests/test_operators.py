"""Test each code path of the generic operators against brute-force reference implementations."""

import random
from collections import Counter
from fractions import Fraction
from statistics import median

import pytest
from pyspark.sql import functions as F

from dipwatch.functions.numbers import exact_ratio
from dipwatch.operators import chains, skew, substrings
from dipwatch.operators.as_of import join_as_of
from dipwatch.operators.packing import pack_bitmaps, count_from_bitmaps, unseen
from dipwatch.operators.ranks import get_values_at_ranks
from dipwatch.sources.literals import create_literal_table
from tests.compare import values


@pytest.fixture
def table(spark):
    def create_df(rows, schema):
        column_names = [column.split()[0] for column in schema.split(", ")]
        return create_literal_table(
            spark, (dict(zip(column_names, row)) for row in rows), schema
        )

    return create_df


@pytest.fixture
def chance():
    return random.Random(3)


@pytest.mark.parametrize("hot_rows", [skew.HOT_ROWS, 100])
@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join(table, chance, monkeypatch, forward, hot_rows):
    monkeypatch.setattr(skew, "HOT_ROWS", hot_rows)
    probes, entries = (
        [
            (chance.choice("aaab" + rare_key), chance.randrange(-40, 40) * 50, i)
            for i in range(size)
        ]
        for rare_key, size in (("c", 300), ("d", 40))
    )
    timestamp_col = F.timestamp_seconds("second")
    joined_df = join_as_of(
        table(probes, "key string, second int, probe_no int").withColumn(
            "asked", timestamp_col
        ),
        table(entries * 2, "key string, second int, entry_no int").withColumn(
            "made", timestamp_col
        ),
        key="key",
        probe_time="asked",
        entry_time="made",
        entry=F.struct("made", "entry_no"),
        forward=forward,
    )

    def find_nearest_entry(key, second):
        candidates = [
            entry
            for entry in entries
            if entry[0] == key and (entry[1] - second) * (1 if forward else -1) >= 0
        ]
        return (min if forward else max)(candidates)[2] if candidates else None

    assert values(joined_df, "probe_no", "entry.entry_no") == [
        (probe_no, find_nearest_entry(key, second)) for key, second, probe_no in probes
    ]


def test_as_of_join_balances_partitions_with_skewed_key_and_timestamp(spark, configure):
    configure(
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"}
    )
    join_columns = {
        "key": F.greatest(F.col("id") - 60_000, F.lit(0)),
        "time": F.timestamp_seconds(F.lit(0)),
    }
    probes_df = spark.range(180_000).withColumns(join_columns)
    entries_df = probes_df.filter("id % 1000 = 0")
    joined_df = join_as_of(
        probes_df,
        entries_df,
        key="key",
        probe_time="time",
        entry_time="time",
        entry=F.struct("time", "id"),
    )
    partition_counts_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(F.count("*"), F.count("entry"))
    )
    _, partition_sizes, match_counts = zip(*values(partition_counts_df))
    assert (sum(partition_sizes), sum(match_counts)) == (180_000, 60_001 + 119)
    assert max(partition_sizes) < 2 * median(partition_sizes)


def test_detects_all_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_ROWS", 3)
    df = spark.range(900).select((F.col("id") % 350).alias("key"))
    assert values(skew.hot_keys(df, "key"), "key") == list(zip(range(200)))


def test_values_at_ranks(table, chance):
    groups = {
        size: sorted(chance.randrange(-60, 60) for _ in range(size))
        for size in (1, 2, 50, 400)
    }
    ranks = [1, 2, 25, 50, 51, 400]
    df = table(
        [(size, value) for size in groups for value in groups[size]],
        "key int, value bigint",
    )
    ranked_df = get_values_at_ranks(
        df,
        ["key"],
        "value",
        7,
        lambda sizes_df: sizes_df.withColumn("rank", F.explode(F.lit(ranks))),
    )
    assert values(ranked_df, "key", "rank", "value") == [
        (size, rank, groups[size][rank - 1] if rank <= size else None)
        for size in groups
        for rank in ranks
    ]


class TestPacking:
    NUMBERS = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 127, 2**63 - 1]
    SCHEMA = "number bigint, item int, flag boolean"

    @pytest.fixture
    def rows(self, chance):
        items = [None, *range(40)]
        return [
            (chance.choice(self.NUMBERS), chance.choice(items), chance.random() < 0.3)
            for _ in range(500)
        ]

    def test_counts_distinct_items_by_flag(self, table, rows):
        counts_df = count_from_bitmaps(
            pack_bitmaps(table(rows, self.SCHEMA), "number", ["item"], ["flag"]),
            "number",
            [],
            ["flag"],
        )
        expected = Counter(
            (number, (number, item, True) in rows)
            for number, item in {row[:2] for row in rows}
        )
        totals = values(counts_df.groupBy("number", "flag").sum("impressions"))
        assert {(number, flag): count for number, flag, count in totals} == expected

    def test_excludes_previously_seen_items(self, table, rows):
        batches = (rows[:100], rows[100:200], rows[200:])
        first_df, second_df, latest_df = (
            pack_bitmaps(table(batch, self.SCHEMA), "number", ["item"])
            for batch in batches
        )
        counts_df = count_from_bitmaps(
            unseen(latest_df, first_df.union(second_df)), "number", []
        )
        new_pairs = {row[:2] for row in rows[200:]} - {row[:2] for row in rows[:200]}
        assert dict(values(counts_df.groupBy("number").sum("impressions"))) == Counter(
            number for number, _ in new_pairs
        )


@pytest.mark.parametrize("inline_limit", [64, 2])
def test_substring_join(table, monkeypatch, inline_limit):
    monkeypatch.setattr(substrings, "INLINE_LIMIT", inline_limit)
    texts = ["", "aab", "b.a", "x\n\U0001f600y", "%"]
    needles = ["", "a", "ab", "ba", ".", "\n", "\U0001f600y", "_"]
    matches_df = substrings.match_substrings(
        table(zip([*texts, None]), "text string"),
        "text",
        table(zip([*needles, "a", None]), "needle string"),
        "needle",
    )
    assert values(matches_df) == sorted(
        (text, needle) for text in texts for needle in needles if needle in text
    )


@pytest.mark.parametrize("broadcast_bytes", [chains.BROADCAST_BYTES, 20_000, 0])
def test_trace_to_roots_handles_long_chains_cycles_and_skew(
    table, chance, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(chains, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(skew, "HOT_ROWS", 50)
    parents = (
        {f"line{i}": f"line{i - 1}" for i in range(130)}
        | {f"fan{i}": "line9" for i in range(150)}
        | {f"ring{i}": f"ring{(i + 1) % 6}" for i in range(6)}
        | {f"tail{i}": f"tail{i - 1}" if i else "ring0" for i in range(20)}
        | {
            f"any{i}": chance.choice([None, f"any{chance.randrange(220)}"])
            for i in range(200)
        }
        | {"self": "self"}
    )
    start_nodes = {*chance.sample(sorted(parents), 120), "line129", "self"}

    def find_root(start):
        node = start
        for depth in range(len(parents)):
            if parents[node] not in parents:
                return start, node, depth
            node = parents[node]
        return start, None, None

    nodes = [(node, parents[node], node in start_nodes) for node in parents]
    roots_df = chains.trace_to_roots(
        table(nodes, "node string, parent string, wanted boolean")
    )
    assert values(roots_df) == [find_root(node) for node in sorted(start_nodes)]


def test_salted_join_balances_partitions_and_preserves_rows(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_df = spark.range(120_000).withColumn(
        "key", F.greatest(F.col("id") - 60_000, F.lit(0))
    )
    lookup_df = spark.range(50_000).select(
        F.col("id").alias("key"), F.lit(1).alias("found")
    )
    joined_df = skew.salted_join(
        skewed_df, lookup_df, "key", skew.hot_keys(skewed_df, "key")
    )
    partition_counts_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(F.count("*"), F.sum("found"))
    )
    _, partition_sizes, match_counts = zip(*values(partition_counts_df))
    assert (sum(partition_sizes), sum(match_counts)) == (120_000, 110_000)
    assert max(partition_sizes) < 1.2 * min(partition_sizes)


@pytest.mark.parametrize(("limit", "kept"), [(3, 3), (2, 100)])
def test_prefilter_applies_only_within_broadcast_limit(spark, monkeypatch, limit, kept):
    monkeypatch.setattr(skew, "BROADCAST_KEYS", limit)
    (filtered_df,) = skew.prefilter_by_keys(spark.range(3), "id", spark.range(100))
    assert values(filtered_df) == list(zip(range(kept)))


def test_exact_ratio_distinguishes_values_beyond_double_precision(table):
    large_value = 10**12 - 1
    pairs = [
        (1, 3),
        (2, 6),
        (large_value - 2, large_value - 1),
        (large_value - 1, large_value),
        (10**30, 7),
        (10**30 + 1, 7),
        (0, 5),
        (5, 5),
    ]
    grouped_by_ratio = table(pairs, "above decimal(38,0), below bigint").groupBy(
        exact_ratio(F.col("above"), F.col("below")).alias("ratio")
    )
    sorted_rows = (
        grouped_by_ratio.agg(F.min(F.struct("above", "below")))
        .orderBy("ratio")
        .collect()
    )
    assert [
        Fraction(int(numerator), denominator)
        for _, (numerator, denominator) in sorted_rows
    ] == sorted({Fraction(*pair) for pair in pairs})
