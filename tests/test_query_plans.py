"""Test the physical plan properties that jobs depend on at scale."""

import re

import pytest

from dipwatch import Lake
from dipwatch.executions.audits import request_polling_audit
from dipwatch.operators import isolation, matching, skew
from dipwatch.operators.matching import match_monitors
from dipwatch.operators.requests import parse_requests, validate_messages
from dipwatch.operators.totals import count_by_version
from dipwatch.plans.builtin import braze_epic_ios, builtin_monitor_counts
from dipwatch.plans.single import run_monitor
from dipwatch.reports.data_quality import repeated_pageview_audit
from dipwatch.reports.totals import top_impression_paths
from dipwatch.streaming.worker import determine_outcomes, worker_queue_run
from dipwatch.tables.day_partitions import write_days
from dipwatch.tables.extracts import monitor_impression_extract
from tests.compare import (
    assert_matches_sql,
    get_scanned_fields,
    get_physical_plan,
    values,
)
from tests.lakes import (
    DAY,
    day,
    make_feature,
    message,
    make_monitor,
    pageview,
    make_request,
)


@pytest.fixture
def final_plan(configure):
    """Return a helper that executes a DataFrame and returns its final physical plan."""
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def get_final_plan(df):
        df.collect()
        return get_physical_plan(df).partition("== Initial Plan ==")[0]

    return get_final_plan


def test_builtin_monitors_share_single_partition_pruned_scan(
    spark, odd_root, output, final_plan
):
    write_days(Lake(spark, odd_root).full_pageviews, output)
    plan = final_plan(builtin_monitor_counts(spark, output, only_day=DAY))
    assert plan.count("FileScan") == 1
    assert re.search(rf"PartitionFilters: \[[^]]*= {DAY}", plan)
    assert not get_scanned_fields(plan) & {
        "variant",
        "id",
        "received_at",
        "browser_id",
        "previous_page_view_id",
    }


def test_monitor_scans_only_required_fields(spark, sample_root, final_plan):
    plan = final_plan(braze_epic_ios(spark, sample_root))
    assert get_scanned_fields(plan) == set(
        "page_view_id received_date browser_version device_type component_events component type action".split()
    )
    assert "StringContains(device_type,IOS)" in plan


def test_catalogue_rules_are_broadcast_joined_before_shuffle(
    spark, sample_root, final_plan
):
    lake = Lake(spark, sample_root)
    plan = final_plan(
        count_by_version(match_monitors(lake.pageviews, lake.monitors), "monitor_id")
    )
    assert plan.count("pageview.parquet") == 1
    assert plan.rindex("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")
    assert "lambdafunction" not in plan


def test_monitored_device_filter_is_pushed_down(spark, make_lake, final_plan):
    lake = Lake(
        spark,
        make_lake(
            pageview=[pageview("a")],
            monitors=[make_monitor(1), make_monitor(2, platform_id="android")],
        ),
    )
    plan = final_plan(match_monitors(lake.pageviews, lake.monitors))
    assert (
        "Or(StringContains(device_type,ANDROID),StringContains(device_type,IOS))"
        in plan
    )


@pytest.mark.parametrize("job", [top_impression_paths, monitor_impression_extract])
def test_catalogue_over_broadcast_limit_uses_salted_join(
    spark, odd_root, monkeypatch, job
):
    monkeypatch.setattr(matching, "BROADCAST_RULES", 2)
    lake = Lake(spark, odd_root)
    assert "salt" in get_physical_plan(match_monitors(lake.pageviews, lake.monitors))
    assert_matches_sql(job(spark, odd_root), job, odd_root)


def test_single_run_pushes_down_device_filter_and_prunes_columns(
    spark, make_lake, final_plan, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        isolation,
        "materialize",
        lambda counts_df, _: plans.append(final_plan(counts_df)) or counts_df,
    )
    root = make_lake(
        pageview=[pageview("a")], features=[make_feature()], monitors=[make_monitor()]
    )
    run_monitor(spark, root, feature_id="card", platform_id="ios", day=DAY)
    (plan,) = plans
    assert "StringContains(device_type,IOS)" in plan and "Join" not in plan
    assert not get_scanned_fields(plan) & {"path", "ab_tests", "id"}


def test_worker_pushes_down_batch_bounds_to_history_scans(spark, make_lake, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    lake = Lake(
        spark,
        make_lake(
            queue_messages=[
                message(1, make_request("e3")),
                message(2, make_request("e5")),
            ]
        ),
    )
    plan = get_physical_plan(
        determine_outcomes(
            validate_messages(lake.messages, lake.features, lake.monitors),
            lake.states,
            lake.result_rows,
        )
    )
    pushed_filters = dict(
        re.findall(r"(execution_\w+)\.parquet.*PushedFilters: (.*)", plan)
    )
    for table in ("execution_states", "execution_rows"):
        assert (
            "GreaterThanOrEqual(execution_id,e3), LessThanOrEqual(execution_id,e5)"
            in pushed_filters[table]
        )
    assert "LessThanOrEqual(changed_at,2024-03-07" in pushed_filters["execution_states"]


def test_top_paths_use_single_scan_and_limit_before_shuffle(
    spark, sample_root, final_plan
):
    plan = final_plan(top_impression_paths(spark, sample_root))
    assert plan.count("pageview.parquet") == 1
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_message_body_is_parsed_once_with_multiple_filters(
    spark, sample_root, final_plan
):
    filtered_df = parse_requests(Lake(spark, sample_root).messages).filter(
        "platform_id = 'ios' AND feature_id != ''"
    )
    assert final_plan(filtered_df).count("parseJson") == 1


def test_messages_with_skewed_execution_id_are_salted(
    spark, odd_root, configure, final_plan, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(skew, "HOT_ROWS", 50)
    lake = Lake(spark, odd_root)
    outcomes_df = determine_outcomes(
        validate_messages(lake.messages, lake.features, lake.monitors),
        lake.states,
        lake.result_rows,
    )
    for result_df in (request_polling_audit(spark, odd_root), outcomes_df):
        assert re.search(
            r"hashpartitioning\(execution_id#\d+, salt", final_plan(result_df)
        )
    for job in (request_polling_audit, worker_queue_run):
        assert_matches_sql(job(spark, odd_root), job, odd_root)


@pytest.mark.parametrize("size", [60, 180])
def test_duplicate_audit_scales_partitions_with_row_count(
    spark, make_lake, final_plan, monkeypatch, size
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10, raising=False)
    audit_df = repeated_pageview_audit(
        spark, make_lake(pageview=[pageview(str(i // 2)) for i in range(size)])
    )
    first_shuffle = final_plan(audit_df).rpartition("Exchange ")[2]
    assert re.match(
        rf"hashpartitioning\(page_view_id#\d+, {size // 10}\)", first_shuffle
    )
    assert "Aggregate" not in first_shuffle
    assert values(audit_df) == [(DAY, size // 2, size, size // 2, 0, 0, 0, 2)]


def test_duplicate_audit_repartitions_skewed_pageviews(
    spark, make_lake, final_plan, monkeypatch
):
    monkeypatch.setattr(skew, "HOT_ROWS", 50)
    duplicates = [
        pageview("a", day(i % 2), browser_version=str(i % 3)) for i in range(60)
    ]
    audit_df = repeated_pageview_audit(
        spark,
        make_lake(pageview=[*duplicates, pageview(""), pageview(""), pageview(None)]),
    )
    assert "RoundRobinPartitioning" in final_plan(audit_df)
    assert values(audit_df) == [(DAY, 2, 62, 55, 1, 1, 1, 60)]
