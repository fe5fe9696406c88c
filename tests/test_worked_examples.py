"""Small test cases with expected results calculated by hand, independently of the jobs and their reference SQL."""

import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from dipwatch import jobs
from tests.arguments import get_job_arguments
from tests.compare import assert_same_rows, collect_rows
from tests.lakes import (
    DAY,
    utc_timestamp,
    day,
    make_event,
    experiment,
    make_feature,
    message,
    make_monitor,
    pageview,
    make_request,
    make_state,
)

ANDROID = "ANDROID_PHONE"
CHECK_PREFIX = "TotalImpressionsIsGreaterThan: "
FAILURE_HEADING = "The following checks failed:\n\n"
ABOVE_THRESHOLD_MESSAGE = "Actual impressions: 2 | Expected impressions: 1 | Percentage: 100% above the threshold"
BELOW_THRESHOLD_MESSAGE = "Actual impressions: 2 | Expected impressions: 3 | Percentage: 33% below the threshold"


def make_pageviews(count, received_date=DAY, id_prefix="view", **columns):
    return [pageview(f"{id_prefix}{i}", received_date, **columns) for i in range(count)]


def make_history(*daily_totals):
    """Build pageviews that produce the given daily totals for the default monitor, starting on ``DAY``."""
    return [
        row
        for offset, total in enumerate(daily_totals)
        for row in make_pageviews(total, day(offset))
    ]


def make_release(release_id, version, released_at):
    return {
        "release_id": release_id,
        "platform_id": "ios",
        "browser_version": version,
        "released_at": released_at,
    }


def make_incident(first_date, last_date):
    return {
        "incident_id": 1,
        "monitor_id": 1,
        "first_date": first_date,
        "last_date": last_date,
    }


def make_edit(edit_id, edited_at, threshold):
    return {
        "edit_id": edit_id,
        "monitor_id": 1,
        "edited_at": edited_at,
        "threshold": threshold,
    }


def make_action_events(*actions):
    return [make_event(action=action) for action in actions]


def case(expected, only="true", **tables):
    """Define the rows expected after filtering by ``only``. Use the default monitor unless ``monitors`` is given."""
    return expected, only, {"monitors": [make_monitor()]} | tables


EXPERIMENT_PAGEVIEWS = [
    pageview("open", ab_tests=[experiment("my_epic", False)] * 2),
    pageview("open", browser_version=None, ab_tests=[experiment("epic", False)]),
    pageview("split", ab_tests=[experiment("epic", True), experiment("banner", False)]),
    pageview("audio", path="/a.mp3?x", ab_tests=[experiment("epic banner", False)]),
    pageview(
        "no path",
        path=None,
        device_type="IOS ANDROID",
        ab_tests=[experiment("epic"), experiment("epic", False)],
    ),
    pageview("capital", ab_tests=[experiment("EPIC", False), experiment("epic", None)]),
    pageview("done", device_type=ANDROID, ab_tests=[experiment("epic", True)]),
    pageview(
        None,
        device_type=ANDROID,
        browser_version="2.0",
        ab_tests=[experiment("epic", True)],
    ),
]
WEEKLY_DROP_PAGEVIEWS = [
    *make_pageviews(4, day(-7), "a", country_code="US"),
    *make_pageviews(1, day(-7), "b", browser_version="2.0"),
    *make_pageviews(1, DAY, "a", country_code="US"),
    *make_pageviews(2, DAY, "c", browser_version=None, country_code="US"),
]
PAGEVIEW_VALUES = ("a", DAY, "1.0", "IOS_PHONE")

CASES = {
    jobs.olgil_epic_ios: case(
        [(DAY, None, 1), (DAY, "1.0", 1)], pageview=EXPERIMENT_PAGEVIEWS
    ),
    jobs.olgil_epic_android: case(
        [(DAY, "1.0", 1), (DAY, "2.0", 0)], pageview=EXPERIMENT_PAGEVIEWS
    ),
    jobs.braze_epic_android: case(
        [(DAY, "1.0", 2), (DAY, "2.0", 0)], pageview=EXPERIMENT_PAGEVIEWS
    ),
    jobs.olgil_banner_ios: case([(DAY, "1.0", 1)], pageview=EXPERIMENT_PAGEVIEWS),
    jobs.catalogue_validation: case(
        [
            ("card", "web", "unknown_platform"),
            ("card", "web", "no_monitor"),
            ("card", "android", "not_scheduled"),
            ("card", "android", "no_rule"),
            ("Card", "ios", "unknown_feature"),
            ("Card", "ios", "no_checks"),
            ("Card", "ios", "bad_threshold"),
        ],
        features=[make_feature(platforms=["ios", "web", None])],
        monitors=[
            make_monitor(),
            make_monitor(2, "card", "android", component_action=None),
            make_monitor(3, "Card", thresholds=[0]),
        ],
    ),
    jobs.check_history: case(
        [
            (1, DAY, 1, 2, 1, True, 1.0, ABOVE_THRESHOLD_MESSAGE),
            (1, DAY, 3, 2, 3, False, -0.33, BELOW_THRESHOLD_MESSAGE),
        ],
        pageview=make_history(2),
        monitors=[make_monitor(thresholds=[1, 0, 3])],
    ),
    jobs.check_summary_messages: case(
        [
            (1, DAY, True, f"{FAILURE_HEADING}{CHECK_PREFIX}{BELOW_THRESHOLD_MESSAGE}"),
            (
                2,
                DAY,
                False,
                f"{CHECK_PREFIX}{ABOVE_THRESHOLD_MESSAGE}\n{CHECK_PREFIX}{ABOVE_THRESHOLD_MESSAGE}",
            ),
            (3, DAY, False, ""),
        ],
        pageview=make_history(2),
        monitors=[
            make_monitor(1, thresholds=[1, 3]),
            make_monitor(2, thresholds=[1, 1]),
            make_monitor(3, thresholds=[]),
        ],
    ),
    jobs.daily_alert_preview: case(
        [
            (
                *(
                    "braze_epic",
                    "ios",
                    "ios",
                    "check_failed",
                    "Data Lake Monitoring | Check Failed for braze_epic",
                ),
                f"{FAILURE_HEADING}{CHECK_PREFIX}Actual impressions: 2 | Expected impressions: 103000 | "
                "Percentage: 100% below the threshold",
            )
        ],
        only="feature_id = 'braze_epic' AND platform_id = 'ios'",
        pageview=make_history(2),
    ),
    jobs.scheduler_dry_run: case(
        [
            ("gate", "web", 1, None, None),
            ("card", "ios", 2, 1, 2),
            ("card", "android", 3, None, None),
        ],
        features=[
            make_feature("card", None, 2),
            make_feature("gate", ["web", "web"], 1),
            make_feature("none", [], 0),
        ],
        monitors=[make_monitor(thresholds=[5, -1, 5])],
    ),
    jobs.execution_cost_by_monitor: case(
        [("card", "ios", 3, 1, 70, 2_000_000.0, 4_000_000)],
        queue_messages=[message(i, make_request(f"e{i % 4}")) for i in range(8)],
        execution_states=[
            make_state(1, "e1", "RUNNING") | {"scanned_bytes": 50},
            make_state(2, "e1", "SUCCEEDED", utc_timestamp(hours=12, seconds=4))
            | {"scanned_bytes": 40},
            make_state(3, "e2", "SUCCEEDED"),
            make_state(4, "e3", "SUCCEEDED") | {"scanned_bytes": 20},
            make_state(5, "e3", "CANCELLED"),
        ],
    ),
    jobs.missed_monitor_runs: case(
        [
            ("card", "ios", day(1), 0, "not_started"),
            ("card", "ios", day(2), 1, "not_succeeded"),
        ],
        features=[make_feature(platforms=["ios"])],
        queue_messages=[
            message(1, make_request("e1")),
            message(2, make_request("e1"), "CODE", utc_timestamp(day(1))),
            message(3, make_request("e3"), "PROD", utc_timestamp(day(2))),
        ],
        execution_states=[make_state(1, "e1", "SUCCEEDED")],
    ),
    jobs.worker_error_alarm: case(
        [("PROD", utc_timestamp(hours=12), 2, 4)],
        features=[make_feature()],
        queue_messages=[
            *[message(1, make_request("e1", "other"))] * 2,
            message(2, "no request"),
            message(
                3, make_request("e1"), sent_at=utc_timestamp(hours=12, seconds=269)
            ),
            message(
                4, make_request("e1"), sent_at=utc_timestamp(hours=12, seconds=270)
            ),
        ],
    ),
    jobs.flatten_ab_tests: case(
        [
            (*PAGEVIEW_VALUES, 1, None, None, None),
            (*PAGEVIEW_VALUES, 2, "gate", "a", True),
        ]
        * 2,
        pageview=[pageview("a", ab_tests=[None, experiment("gate")])] * 2
        + [pageview("b", ab_tests=[])],
    ),
    jobs.flatten_component_events: case(
        [
            (*PAGEVIEW_VALUES, 1, "APP_EPIC", "c1", "VIEW"),
            (*PAGEVIEW_VALUES, 2, None, None, "CLICK"),
        ],
        pageview=[
            pageview("a", component_events=[make_event(), {"action": "CLICK"}]),
            pageview("b", component_events=None),
        ],
    ),
    jobs.component_action_funnel: case(
        [(DAY, "APP_EPIC", 3, 2, 1, 1)],
        pageview=[
            pageview(
                "in order",
                component_events=make_action_events("INSERT", "CLOSE", "VIEW", "CLICK"),
            ),
            pageview(
                "early click",
                component_events=make_action_events("INSERT", "CLICK", "VIEW"),
            ),
            pageview("two rows", component_events=make_action_events("INSERT")),
            pageview("two rows", component_events=make_action_events("VIEW", "CLICK")),
        ],
    ),
    jobs.rolling_weekly_reach: case(
        [
            ("APP_EPIC", DAY, 2, 2, 2),
            *(("APP_EPIC", day(offset), 0, 2, 0) for offset in range(1, 7)),
            ("APP_EPIC", day(7), 1, 1, 0),
        ],
        pageview=[
            *make_pageviews(2),
            pageview("b", browser_id=2),
            pageview("c", browser_id=None),
            pageview("d", day(7)),
        ],
    ),
    jobs.impressions_cube: case(
        [
            (
                "APP_EPIC",
                day_bit + device_bit + country_bit,
                received_date,
                device,
                country,
                impressions,
                1,
            )
            for day_bit, received_date in ((0, DAY), (4, None))
            for device_bit, device in ((0, "IOS_PHONE"), (2, None))
            for country_bit, country, impressions in (
                (0, "GB", 2),
                (0, None, 1),
                (1, None, 2),
            )
        ],
        pageview=[*make_pageviews(2), *make_pageviews(1, country_code=None)],
    ),
    jobs.daily_load_health: case(
        [
            (DAY, 24, 24, 0, 0, 0, 0, 24, 0, "complete"),
            (day(1), 0, 0, 0, 0, 0, 0, 0, 0, "missing"),
            (day(2), 1, 1, 1, 0, 1, 0, 0, 1, "partial"),
        ],
        pageview=[
            *(
                pageview("a", received_at=utc_timestamp(hours=hour))
                for hour in range(24)
            ),
            pageview(
                None,
                day(2),
                browser_version="",
                path=None,
                ab_tests=[None],
                component_events=[],
            ),
        ],
    ),
    jobs.late_arrival_impact: case(
        [(1, DAY, 2, 3, 2)],
        pageview=[
            pageview(
                str(hours),
                day(1),
                event_at=utc_timestamp(hours=23),
                received_at=utc_timestamp(day(1), hours=hours),
            )
            for hours in (1, 11.99, 12)
        ],
        monitors=[make_monitor(thresholds=[1, 2, 2, 3])],
    ),
    jobs.repeated_pageview_audit: case(
        [(DAY, 2, 5, 1, 2, 1, 1, 3)],
        pageview=[
            *(
                pageview("a"),
                pageview("a"),
                pageview("a", day(1), browser_version=None),
            ),
            *(pageview("", ab_tests=[]), pageview("", ab_tests=None), pageview(None)),
        ],
    ),
    jobs.traffic_mix_drift: case(
        [
            ("browser_version", day(2), DAY, 0.25, 1, 0),
            ("country_code", day(2), DAY, 1.0, 1, 1),
            ("device_type", day(2), DAY, 0.0, 0, 0),
        ],
        pageview=[
            pageview("a", country_code=None),
            *make_pageviews(3, day(2)),
            pageview("b", day(2), browser_version=None),
        ],
    ),
    jobs.drop_attribution_by_version: case(
        [
            (1, "1.0", 4, 1, 3, 0.75, 1),
            (1, "2.0", 1, 0, 1, 0.25, 2),
            (1, None, 0, 2, -2, None, 3),
        ],
        pageview=WEEKLY_DROP_PAGEVIEWS,
    ),
    jobs.drop_drilldown: case(
        [(1, 1, "browser_version", "1.0", 3), (1, 2, "browser_version", "2.0", 1)],
        pageview=WEEKLY_DROP_PAGEVIEWS,
    ),
    jobs.experiment_variant_balance: case(
        [("gate", "a", 2, 1, 1, 2.0), ("gate", "b", 0, 1, 0, 2.0)],
        pageview=[
            pageview(
                "p",
                browser_id=browser_id,
                ab_tests=[experiment("gate", completed, variant)],
            )
            for browser_id, completed, variant in (
                (1, True, "a"),
                (2, False, "a"),
                (3, True, "a"),
                (3, True, "b"),
            )
        ],
    ),
    jobs.frequent_test_combinations: case(
        [(["x", "y"], 2, 0.5)],
        pageview=[
            pageview(name, ab_tests=[*map(experiment, tests)])
            for name, tests in (
                ("a", "yxz"),
                ("b", "x"),
                ("b", "yy"),
                ("c", "z"),
                ("d", ""),
                (None, "xz"),
            )
        ],
    ),
    jobs.release_regression_check: case(
        [(1, "APP_EPIC", 4, 1, 2, 2, 0.25, True)],
        pageview=[
            *make_pageviews(4, browser_version="2.0", component_events=[]),
            *make_pageviews(1, browser_version="2.0"),
            *make_pageviews(2, day(6)),
            *make_pageviews(9, day(7)),
        ],
        app_releases=[make_release(1, "2.0", utc_timestamp(hours=10))],
    ),
    jobs.version_adoption: case(
        [
            ("ios", DAY, 1, 1, 0.25),
            ("ios", DAY, 0, 2, 0.5),
            ("ios", DAY, None, 1, 0.25),
        ],
        pageview=[
            pageview(version, browser_version=version)
            for version in ("1.0", "2.0", "3.0", "unlisted")
        ],
        app_releases=[
            *(
                make_release(1, "1.0", utc_timestamp(day(-9))),
                make_release(2, "2.0", utc_timestamp(day(-5))),
            ),
            *(
                make_release(3, "2.0", utc_timestamp(day(-2))),
                make_release(4, "3.0", utc_timestamp(day(1))),
            ),
        ],
    ),
    jobs.monitor_filter_funnel: case(
        [(1, DAY, 5, 4, 3, 2, 1)],
        pageview=[
            pageview("device", device_type=ANDROID),
            pageview("path", path=None),
            pageview("no event", component_events=[]),
            pageview(
                "apart",
                component_events=[make_event(action="CLICK"), make_event("APP_BANNER")],
            ),
            pageview(None),
        ],
        monitors=[make_monitor(skip_text=".mp3")],
    ),
    jobs.monitor_near_misses: case(
        [(1, DAY, 1, 3, 2)],
        pageview=[
            *(
                pageview("a"),
                pageview("a", device_type="ios"),
                pageview("b", device_type="ios"),
            ),
            *(
                pageview(component_type, component_events=[make_event(component_type)])
                for component_type in (" app_epic ", "\tAPP_EPIC")
            ),
        ],
    ),
    jobs.monitor_overlap: case(
        [(1, 2, 3, 2, 1, 0.25)],
        pageview=[
            *make_pageviews(3),
            *make_pageviews(1, day(1), device_type=ANDROID),
            pageview("own", device_type=ANDROID),
        ],
        monitors=[
            make_monitor(1),
            make_monitor(2, platform_id="android"),
            make_monitor(3, platform_id="web"),
        ],
    ),
    jobs.monitor_coverage_gaps: case(
        [
            ("ios", "component", "APP_EPIC", 1, DAY, day(1), 1),
            ("ios", "test", "a gate", 1, DAY, DAY, 1),
            ("ios", "test", "Gate", 1, DAY, DAY, 0),
            ("android", "component", "APP_EPIC", 0, day(1), day(1), 0),
        ],
        pageview=[
            pageview("a", ab_tests=[experiment("a gate"), experiment("Gate")]),
            pageview(None, day(1), device_type="IOS ANDROID"),
        ],
        monitors=[make_monitor(test_text="gate")],
    ),
    jobs.threshold_suggestions: case(
        [(1, 4, 7, 9, 5)],
        pageview=make_history(9, 7, 0, 1, 12, 10),
        incidents=[make_incident(day(3), day(3))],
    ),
    jobs.threshold_backtest: case(
        [(1, 1, 1, 1, 3, 1, 0.5, 0.25)],
        pageview=make_history(2, 0, 1, 2, 2, 2),
        incidents=[make_incident(day(2), None)],
    ),
    jobs.point_in_time_checks: case(
        [
            (1, DAY, 2, None, None, None),
            (1, day(1), 3, 5, 3, False),
            (1, day(2), 4, 1, None, None),
        ],
        pageview=make_history(2, 3, 4),
        threshold_edits=[
            make_edit(4, utc_timestamp(day(2), hours=12), 1),
            make_edit(5, utc_timestamp(day(2), hours=12), 3),
            make_edit(1, utc_timestamp(day(3)), 0),
        ],
    ),
    jobs.alert_episodes: case(
        [(1, 1, day(1), day(2), 2, 0, False), (1, 1, day(4), day(4), 1, 1, True)],
        pageview=make_history(2, 1, 0, 2, 1),
    ),
    jobs.version_overcount: case(
        [(1, DAY, 6, 4, 1, 1.5)],
        pageview=[
            *make_pageviews(4),
            *make_pageviews(1, browser_version=None),
            *make_pageviews(1, browser_version=""),
        ],
    ),
    jobs.heavy_browser_inflation: case(
        [(1, DAY, 3, 16, 12, 4, 7 / 16)],
        pageview=[
            *make_pageviews(7, browser_id=9),
            *make_pageviews(7, browser_id=4),
            *make_pageviews(2),
            *make_pageviews(9, browser_id=None),
        ],
    ),
    jobs.platform_weekly_comparison: case(
        [
            ("card", DAY, 4, None, None, None),
            ("card", day(7), 3, None, 0.75, None),
            ("card", day(8), 2, None, None, None),
        ],
        only="ios_total > 0",
        pageview=make_history(4, 0, 0, 0, 0, 0, 0, 3, 2),
    ),
    jobs.impression_entry_paths: case(
        [(False, "/front", 3, 2, 1.0), (True, None, 1, None, None)],
        pageview=[
            pageview(
                "a", path="/front", previous_page_view_id="gone", component_events=[]
            ),
            *(
                pageview("b", previous_page_view_id="a"),
                pageview("c", previous_page_view_id="b"),
            ),
            *(
                pageview("d", path="/front"),
                pageview("d"),
                pageview("loop", previous_page_view_id="loop"),
            ),
        ],
    ),
    jobs.trailing_anomaly_scores: case(
        [(1, day(14), 3, 9.0, 1.0, -6.0, True)], pageview=make_history(*[8, 10] * 7, 3)
    ),
    jobs.clipped_baseline: case(
        [(1, 1, 6, 5.0, math.sqrt(2 / 3))], pageview=make_history(4, 5, 6, 4, 5, 6, 40)
    ),
    jobs.adaptive_baseline: case(
        [
            (1, day(7), 2, 4.0, True),
            (1, day(8), 8, 4.0, False),
            (1, day(9), 3, 5.0, False),
        ],
        pageview=make_history(1, 2, 3, 4, 5, 6, 7, 2, 8, 3),
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, make_lake):
    """Run the selected cases concurrently, since a single small job leaves most cores idle."""

    def run_job(job, root):
        return collect_rows(
            job(spark, root, **get_job_arguments(job)).filter(CASES[job][1])
        )

    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            job: pool.submit(run_job, job, make_lake(**CASES[job][2]))
            for job in selected_jobs
        }


@pytest.mark.parametrize("job", CASES)
def test_job_returns_expected_rows(results, job):
    actual = results[job].result()
    assert_same_rows(
        actual, [dict(zip(actual[0], row, strict=True)) for row in CASES[job][0]]
    )
