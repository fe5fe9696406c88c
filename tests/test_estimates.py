"""Tests that sketch and sample estimates stay within their documented error bounds."""

import math

import pytest

from dipwatch import Lake
from dipwatch.reports.sketches import (
    approx_daily_totals,
    approx_delay_quantiles,
    approx_frequent_paths,
    approx_reach_rollup,
)
from dipwatch.tables.extracts import sampled_monitor_preview
from tests.compare import run_sql, values
from tests.lakes import DAY, day, pageview


@pytest.fixture(params=["large_root", "odd_root", "idle_root"])
def root(request):
    return request.getfixturevalue(request.param)


def query_exact_values(root, query):
    """Run a SQL query and return its last column, keyed by a tuple of the other columns."""
    return index_by_keys(tuple(row.values()) for row in run_sql(root, query))


def index_by_keys(rows):
    return {row[:-1]: row[-1] for row in rows}


def assert_close(estimates, exact_counts):
    assert estimates.keys() == exact_counts.keys()
    errors = [
        (abs(estimates[key] - count), count) for key, count in exact_counts.items()
    ]
    assert all(error <= max(5, 0.1 * count) for error, count in errors)
    assert sum(error <= max(2, 0.03 * count) for error, count in errors) >= 0.95 * len(
        errors
    )


def test_daily_totals(spark, root):
    exact_counts = query_exact_values(
        root, "SELECT * FROM $daily_totals WHERE total > 0"
    )
    assert_close(index_by_keys(values(approx_daily_totals(spark, root))), exact_counts)


def test_reach(spark, root):
    exact_counts = query_exact_values(
        root,
        """SELECT component_type, grain, period_start, count(DISTINCT browser_id)
        FROM (
            SELECT *, unnest(['day', 'week', 'all']) AS grain,
                unnest([received_date, date_trunc('week', received_date)::DATE, NULL]) AS period_start
            FROM $views
        )
        WHERE browser_id IS NOT NULL GROUP BY ALL""",
    )
    assert_close(index_by_keys(values(approx_reach_rollup(spark, root))), exact_counts)


def test_reach_includes_days_no_longer_in_source_table(spark, make_lake, output):
    for received_date, browser_ids in ((day(-1), [1, 2]), (DAY, [2, 3])):
        root = make_lake(
            pageview=[
                pageview("a", received_date, browser_id=browser_id)
                for browser_id in browser_ids
            ]
        )
        reach_df = approx_reach_rollup(spark, root, output=output)
    assert values(reach_df, "grain", "estimated_browsers") == [
        ("all", 3),
        ("day", 2),
        ("day", 2),
        ("week", 3),
    ]


def test_delay_quantiles(spark, root):
    delays_by_group = query_exact_values(
        root,
        """SELECT received_date, device_type, list_sort(list(epoch_us(received_at) - epoch_us(event_at)))
        FROM pageview WHERE event_at IS NOT NULL GROUP BY ALL""",
    )
    rows = values(approx_delay_quantiles(spark, root))
    assert index_by_keys(row[:3] for row in rows) == {
        group: len(delays) for group, delays in delays_by_group.items()
    }
    for received_date, device_type, size, *estimates in rows:
        delays = delays_by_group[received_date, device_type]
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = math.floor((quantile - 0.005) * size)
            max_rank = math.ceil((quantile + 0.005) * size)
            assert delays[max(min_rank, 1) - 1] <= estimate <= delays[max_rank - 1]


def test_frequent_paths(spark, root):
    exact_counts = query_exact_values(
        root,
        "SELECT component_type, path, count(*) FROM $views WHERE path IS NOT NULL GROUP BY ALL",
    )
    group_sizes = query_exact_values(
        root, "SELECT component_type, count(path) FROM $views GROUP BY ALL"
    )
    rows = values(approx_frequent_paths(spark, root))
    assert {
        key
        for key, count in exact_counts.items()
        if count >= 0.01 * group_sizes[key[:1]]
    } <= {row[:2] for row in rows}
    for component_type, path, size, estimate in rows:
        assert size == group_sizes[(component_type,)]
        assert exact_counts[component_type, path] >= 0.008 * size
        assert abs(estimate - exact_counts[component_type, path]) <= 0.002 * size


def test_sampled_totals(spark, root):
    weights_by_monitor = query_exact_values(
        root,
        """SELECT monitor_id, list(weight) FROM (
            SELECT monitor_id, count(DISTINCT (received_date, browser_version)) AS weight
            FROM $matched WHERE page_view_id IS NOT NULL GROUP BY monitor_id, page_view_id
        ) GROUP BY ALL""",
    )
    estimates = index_by_keys(values(sampled_monitor_preview(spark, root)))
    assert list(estimates) == values(Lake(spark, root).monitors, "monitor_id")
    for monitor_key, estimate in estimates.items():
        weights = weights_by_monitor.get(monitor_key, [])
        assert abs(estimate - sum(weights)) <= 20 + 15 * math.hypot(*weights)


def test_sample_is_deterministic_and_keeps_all_records_per_pageview(
    spark, sample_root, tmp_path
):
    def count_records_by_id(root):
        return set(values(Lake(spark, root).pageviews.groupBy("page_view_id").count()))

    for run in ("first", "second"):
        sampled_monitor_preview(spark, sample_root, output=f"{tmp_path}/{run}")
    sample_counts = count_records_by_id(f"{tmp_path}/first/sample")
    source_counts = count_records_by_id(sample_root)
    assert sample_counts == count_records_by_id(f"{tmp_path}/second/sample")
    assert sample_counts < source_counts
    assert len(sample_counts) == pytest.approx(len(source_counts) / 10, rel=0.1)
