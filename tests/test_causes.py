"""Tests that root cause ranking and the incident classifier detect injected faults."""

from collections import defaultdict

import pytest

from dipwatch.models.incidents import incident_classifier
from dipwatch.reports.causes import alert_cause_ranking
from tests.compare import assert_same_rows, run_sql, values
from tests.lakes import utc_timestamp, day, make_event, make_monitor, pageview


def make_traffic(offset, hours=range(24), per_hour=4, **overrides):
    """Build one day of impressions, applying the column overrides to every second record."""
    received_date = day(offset)
    return [
        pageview(
            f"{hour}-{index}",
            received_date,
            received_at=utc_timestamp(received_date, hours=hour),
            **(overrides if index % 2 else {}),
        )
        for hour in hours
        for index in range(per_hour)
    ]


def test_ranks_each_injected_fault_first_on_its_day(spark, make_lake):
    rows_by_fault = {
        "collector_stall": make_traffic(0, hours=range(10)),
        "traffic_shift": make_traffic(1, per_hour=2),
        "renamed_tag": make_traffic(2, component_events=[make_event("app_epic ")]),
        "release": make_traffic(3, browser_version="2.0", component_events=[]),
        "feature_fault": make_traffic(4, component_events=[]),
        "threshold_edit": make_traffic(5),
    }
    baseline = [make_traffic(offset) for offset in range(-12, 0)]
    root = make_lake(
        pageview=[row for rows in (*baseline, *rows_by_fault.values()) for row in rows],
        monitors=[make_monitor(thresholds=[70])],
        app_releases=[
            {
                "release_id": 1,
                "platform_id": "ios",
                "browser_version": "2.0",
                "released_at": utc_timestamp(day(3)),
            }
        ],
        threshold_edits=[
            {
                "edit_id": 1,
                "monitor_id": 1,
                "edited_at": utc_timestamp(day(6)),
                "threshold": 500,
            }
        ],
    )
    top_causes_df = alert_cause_ranking(spark, root).filter(
        "cause_rank = 1 AND score > 0.9"
    )
    assert values(top_causes_df, "check_date", "cause") == [
        (day(offset), cause) for offset, cause in enumerate(rows_by_fault)
    ]


def test_persistent_fault_does_not_become_the_baseline(spark, make_lake):
    fault_offsets = [*range(5, 12), *range(13, 16)]
    tags = {
        offset: "app_epic" if offset in fault_offsets else "APP_EPIC"
        for offset in range(16)
    }
    rows = [
        row | {"component_events": [make_event(tag)]}
        for offset, tag in tags.items()
        for row in make_traffic(offset)
    ]
    causes_df = alert_cause_ranking(
        spark, make_lake(pageview=rows, monitors=[make_monitor(thresholds=[70])])
    )
    assert values(causes_df, "check_date", "cause") == [
        (day(offset), "renamed_tag") for offset in fault_offsets
    ]


def test_threshold_edit_cause_requires_a_threshold_increase(spark, make_lake):
    edits = [(utc_timestamp(day(-9)), 900), (utc_timestamp(day(2)), 500)]
    root = make_lake(
        pageview=[row for offset in range(4) for row in make_traffic(offset)],
        monitors=[make_monitor(thresholds=[500])],
        threshold_edits=[
            {
                "edit_id": edit_id,
                "monitor_id": 1,
                "edited_at": edited_at,
                "threshold": threshold,
            }
            for edit_id, (edited_at, threshold) in enumerate(edits)
        ],
    )
    assert (
        values(alert_cause_ranking(spark, root), "cause")
        == [("threshold_too_high",)] * 8
    )


def test_outage_affecting_most_monitors_scores_above_all_healthy_days(spark, make_lake):
    def make_daily_records(offset):
        ios_overrides = {"component_events": []} if offset in (8, 9, 24, 25) else {}
        android_overrides = {"device_type": "ANDROID_PHONE"}
        return [
            row | overrides
            for row in make_traffic(offset, per_hour=2 + offset % 3)
            for overrides in (ios_overrides, android_overrides)
        ]

    root = make_lake(
        pageview=[row for offset in range(30) for row in make_daily_records(offset)],
        monitors=[
            make_monitor(
                monitor_id, f"f{monitor_id}", "ios" if monitor_id < 3 else "android"
            )
            for monitor_id in range(5)
        ],
        incidents=[
            {
                "incident_id": start + monitor_id,
                "monitor_id": monitor_id,
                "first_date": day(start),
                "last_date": day(start + 1),
            }
            for start in (8, 24)
            for monitor_id in range(3)
        ],
    )
    scores_df = incident_classifier(spark, root)
    assert (
        min(values(scores_df.filter("covered"), "score"))
        > (0.5,)
        > max(values(scores_df.filter("NOT covered"), "score"))
    )


@pytest.mark.parametrize("tables", ["odd_root", "idle_root"])
def test_ranking_covers_exactly_the_failed_checks_with_normalised_scores(
    spark, request, tables
):
    root = request.getfixturevalue(tables)
    scores_by_check = defaultdict(list)
    for *check, _, score in values(
        alert_cause_ranking(spark, root).drop("cause", "evidence")
    ):
        scores_by_check[tuple(check)].append(score)
    for ranked_scores in scores_by_check.values():
        assert ranked_scores == sorted(ranked_scores, reverse=True)
        assert sum(ranked_scores) == pytest.approx(1)

    columns = ["monitor_id", "check_date", "check_no", "total", "expected"]
    failed_checks_sql = f"SELECT {', '.join(columns)} FROM $daily_totals JOIN $checks USING (monitor_id) WHERE total <= expected"
    ranked_checks = [dict(zip(columns, check)) for check in scores_by_check]
    assert_same_rows(
        [check for check in ranked_checks if check["check_no"] > 0],
        run_sql(root, failed_checks_sql),
    )
