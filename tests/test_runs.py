"""Test the outputs, input validation and error handling of monitoring runs."""

from dataclasses import replace
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from dipwatch import Lake
from dipwatch.operators.catalogue import UnknownMonitorError
from dipwatch.plans import backfill
from dipwatch.plans.backfill import monitoring_backfill
from dipwatch.plans.builtin import (
    BRAZE_EPIC_IOS,
    braze_epic_ios,
    write_builtin_catalogue,
)
from dipwatch.plans.catalogue import catalogue_monitoring_run
from dipwatch.plans.custom import custom_monitors_isolated
from dipwatch.plans.cycle import run_cycle
from dipwatch.plans.daily import check_day, daily_monitoring_run, run_daily
from dipwatch.plans.scheduler import scheduler_start_queries
from dipwatch.plans.single import run_monitor, single_monitor_run
from dipwatch.plans.sql_monitors import SqlMonitor, sql_monitor_run
from dipwatch.settings import yesterday
from dipwatch.streaming.worker import worker_queue_run
from dipwatch.tables.day_partitions import write_days
from tests.arguments import CONDITIONS
from tests.compare import assert_matches_sql, values
from tests.lakes import (
    DAY,
    utc_timestamp,
    list_data_files,
    day,
    experiment,
    make_feature,
    make_monitor,
    pageview,
    write_lake,
)


@pytest.fixture
def root(make_lake):
    """Create a lake with two iOS impressions (passing), none on Android, and a feature/platform pair with no monitor."""
    return make_lake(
        pageview=[
            pageview("a"),
            pageview("a"),
            pageview("a", browser_version=None),
            pageview("b", day(-1)),
        ],
        features=[make_feature("card"), make_feature("bare", ["ios"], 2)],
        monitors=[
            make_monitor(1),
            make_monitor(2, platform_id="android", thresholds=[0, 4]),
        ],
    )


class TestDailyRun:
    def test_checks_yesterday_by_default(self, spark, make_lake, output):
        today = datetime.now(timezone.utc).date()
        root = make_lake(
            pageview=[pageview("a", today - timedelta(days=1)), pageview("b", today)]
        )
        assert ("braze_epic", "ios", 1) in values(
            run_daily(spark, root), "feature_id", "platform_id", "actual"
        )

    @pytest.mark.parametrize(
        ("stage", "targets"),
        [("PROD", {"ios", "android"}), ("CODE", {"testing-alerts"})],
    )
    def test_writes_one_routed_alert_per_failed_monitor(
        self, spark, root, output, stage, targets
    ):
        run_daily(spark, root, today=day(1), stage=stage, output=output)
        alerts = spark.read.parquet(f"{output}/alerts").collect()
        assert len(alerts) == 5
        assert {alert.alert_target for alert in alerts} == targets
        assert len({(alert.run_id, alert.check_date) for alert in alerts}) == 1
        for alert in alerts:
            assert (
                alert.subject
                == f"Data Lake Monitoring | Check Failed for {alert.feature_id}"
            )
            assert alert.message.startswith("The following checks failed:")
        counts_df = spark.read.parquet(alerts[0].counts_path)
        assert values(counts_df, "browser_version", "impressions") == [
            (None, 1),
            ("1.0", 1),
        ]

    def test_rerun_overwrites_date_partition_and_clears_stale_alerts(
        self, spark, root, output
    ):
        lake = Lake(spark, root)
        monitors = [replace(BRAZE_EPIC_IOS, thresholds=(2,))]
        for check_date in (day(-1), DAY):
            check_day(lake, check_date, monitors, "PROD", output)
        write_lake(root, pageview=[pageview("late")])
        check_day(lake, DAY, monitors, "PROD", output)
        assert values(
            spark.read.parquet(f"{output}/results"), "check_date", "actual"
        ) == [(day(-1), 1), (DAY, 3)]
        assert values(spark.read.parquet(f"{output}/alerts"), "check_date") == [
            (day(-1),)
        ]

    def test_unreadable_column_fails_only_dependent_monitors(
        self, spark, root, tmp_path, output
    ):
        write_lake(root, pageview=[pageview("c", device_type="ANDROID_PHONE")])
        invalid_df = Lake(spark, root).pageviews.withColumn("path", F.lit(7))
        invalid_df.write.parquet(f"{tmp_path}/pageview.parquet")
        results_df = daily_monitoring_run(spark, str(tmp_path), day=DAY, output=output)
        assert values(
            results_df.filter("actual IS NOT NULL"), "feature_id", "actual"
        ) == [
            ("braze_epic", 1),
            ("braze_epic", 2),
        ]
        failures_df = spark.read.parquet(f"{output}/alerts").filter(
            "reason = 'run_failed' AND error_text != ''"
        )
        assert values(failures_df, "feature_id") == [
            ("olgil_banner",),
            ("olgil_epic",),
            ("olgil_epic",),
        ]

    def test_only_day_filters_counts_by_date(self, spark, root):
        assert values(braze_epic_ios(spark, root, only_day=day(-1))) == [
            (day(-1), "1.0", 1)
        ]


class TestCatalogueRun:
    def test_writes_idempotently_and_reports_catalogue_problems(
        self, spark, root, output
    ):
        for check_date in (day(-1), DAY, DAY):
            outcomes_df = catalogue_monitoring_run(
                spark, root, day=check_date, stage="PROD", output=output
            )
        assert values(outcomes_df, "outcome", "total") == [
            ("alert", 0),
            ("error", None),
            ("ok", 2),
        ]

        def read_output(table, *columns):
            return values(
                spark.read.parquet(f"{output}/{table}").filter(
                    F.col("check_date") == DAY
                ),
                *columns,
            )

        assert read_output("counts", "monitor_id", "impressions") == [(1, 1), (1, 1)]
        assert read_output("results", "monitor_id", "check_no", "acceptable") == [
            (1, 1, True),
            (2, 2, False),
        ]
        assert read_output("alerts", "alert_target") == [("android",)]
        assert read_output("problems", "feature_id", "problem") == [
            ("bare", "no_monitor"),
            ("card", "bad_threshold"),
        ]
        assert spark.read.parquet(f"{output}/results").count() == 4

    def test_builtin_catalogue_totals_match_daily_run(self, spark, odd_root, output):
        write_days(Lake(spark, odd_root).pageviews_on(DAY), output)
        write_builtin_catalogue(spark, output)
        assert values(
            catalogue_monitoring_run(spark, output, day=DAY),
            "feature_id",
            "platform_id",
            "total",
        ) == values(
            daily_monitoring_run(spark, odd_root, day=DAY),
            "feature_id",
            "platform_id",
            "actual",
        )
        with pytest.raises(AnalysisException, match="already exists"):
            write_builtin_catalogue(spark, output)


class TestSingleRun:
    @pytest.mark.parametrize(
        ("feature_id", "platform_id", "words"),
        [
            ("Card", "ios", "valid features: card, bare"),
            ("card", "web", "valid platforms: ios, android"),
            ("bare", "android", "not monitored on android"),
            ("bare", "ios", "monitors table has no row"),
        ],
    )
    def test_rejects_unknown_monitor(
        self, spark, root, caplog, feature_id, platform_id, words
    ):
        with pytest.raises(UnknownMonitorError, match=words):
            run_monitor(
                spark, root, feature_id=feature_id, platform_id=platform_id, day=DAY
            )
        assert single_monitor_run(
            spark, root, feature_id=feature_id, platform_id=platform_id
        ).isEmpty()
        assert words in caplog.text

    def test_unknown_feature_error_lists_all_features(self, spark, make_lake):
        feature_ids = [f"f{i}" for i in range(205)]
        root = make_lake(
            features=[
                make_feature(feature_id, list_no=i)
                for i, feature_id in enumerate(feature_ids)
            ]
        )
        with pytest.raises(UnknownMonitorError, match=f"{', '.join(feature_ids)}$"):
            run_monitor(spark, root, feature_id="other", platform_id="ios")

    def test_alerts_on_failure_and_logs_summary_on_success(
        self, spark, root, output, caplog
    ):
        caplog.set_level("INFO", "dipwatch")
        for platform_id in ("android", "ios"):
            run_monitor(
                spark,
                root,
                feature_id="card",
                platform_id=platform_id,
                day=DAY,
                output=output,
            )
        assert values(
            spark.read.parquet(f"{output}/monitor_alerts"), "platform_id"
        ) == [("android",)]
        assert "100% above the threshold" in caplog.text


class TestScheduler:
    def test_dry_run_needs_no_pageviews_and_writes_nothing(
        self, spark, tmp_path, output
    ):
        write_builtin_catalogue(spark, str(tmp_path))
        schedule_df = scheduler_start_queries(
            spark, str(tmp_path), dry_run=True, output=output
        )
        assert values(schedule_df, "run_order", "platform_id") == list(
            enumerate(["ios", "android"] * 2 + ["ios"], 1)
        )
        assert not list_data_files(output)

    def test_enqueues_idempotently_and_worker_checks_results(self, spark, root, output):
        for _ in range(2):
            scheduler_start_queries(spark, root, day=DAY, stage="PROD", output=output)
        lake = Lake(spark, root, queue_root=output)
        assert [
            due_at - sent_at
            for sent_at, due_at in values(lake.messages, "sent_at", "due_at")
        ] == [timedelta(seconds=30)] * 2
        assert values(lake.result_rows.groupBy("execution_id").count(), "count") == [
            (1,),
            (3,),
        ]
        assert values(spark.read.parquet(f"{output}/not_started"), "feature_id") == [
            ("bare",)
        ]
        outcomes_df = worker_queue_run(
            spark, root, queue_root=output, now=max(values(lake.messages, "due_at"))[0]
        )
        assert values(outcomes_df.drop("message_id")) == [
            ("check_failed", 0, "android"),
            ("passed", 2, None),
        ]

    def test_starts_and_retries_single_feature_platform_pair(self, spark, root, output):
        for attempt in (1, 2):
            scheduler_start_queries(
                spark,
                root,
                feature_id="card",
                platform_id="ios",
                attempt=attempt,
                output=output,
            )
        assert Lake(spark, output).messages.count() == 2
        with pytest.raises(UnknownMonitorError):
            scheduler_start_queries(spark, root, feature_id="bare", platform_id="ios")


class TestBackfill:
    def test_resumes_from_first_incomplete_batch(
        self, spark, odd_root, output, monkeypatch
    ):
        batches = []
        original_check_days = backfill.check_days

        def interrupt_second_batch(lake, days):
            batches.append(days)
            if len(batches) == 2:
                raise InterruptedError
            return original_check_days(lake, days)

        monkeypatch.setattr(backfill, "check_days", interrupt_second_batch)
        with pytest.raises(InterruptedError):
            monitoring_backfill(spark, odd_root, days_per_step=9, output=output)
        assert_matches_sql(
            monitoring_backfill(spark, odd_root, output=output),
            monitoring_backfill,
            odd_root,
        )
        assert batches[2][0] == batches[1][0]

    def test_redo_leaves_other_partitions_unchanged(self, spark, root, output):
        monitoring_backfill(spark, root, output=output)
        other_partition_files = list_data_files(f"{output}/results/check_date={DAY}")
        write_lake(root, pageview=[pageview("late", day(-1))])
        reprocessed_df = monitoring_backfill(
            spark, root, first_day=day(-2), last_day=day(-1), redo=True, output=output
        )
        assert values(
            reprocessed_df.filter("monitor_id = 1"), "check_date", "total"
        ) == [(day(-2), 0), (day(-1), 2)]
        assert (
            list_data_files(f"{output}/results/check_date={DAY}")
            == other_partition_files
        )


class TestCustomMonitors:
    def test_detects_failures_regardless_of_monitor_name(self, spark, root, output):
        conditions = {
            "missing_column": F.col("country_code") == "GB",
            "strict_path": "path = 'elsewhere'",
            "unparsable": "path = = 1",
            "not_boolean": "browser_id + 1",
            "aggregate": "count(*) > 0",
            "divides_by_zero": "1 / (browser_id - 1) > 0",
        }
        runs_df = custom_monitors_isolated(
            spark,
            root,
            conditions=conditions,
            day=DAY,
            stage="PROD",
            team="apps",
            output=output,
        )
        assert values(runs_df.filter("error_text IS NULL").drop("error_text")) == [
            ("missing_column", "SUCCEEDED", 2),
            ("strict_path", "SUCCEEDED", 0),
        ]
        failed_monitors = ["aggregate", "divides_by_zero", "not_boolean", "unparsable"]
        assert values(runs_df.filter("error_text != ''").drop("error_text")) == [
            (name, "FAILED", None) for name in failed_monitors
        ]
        alerts_df = spark.read.parquet(f"{output}/custom_alerts")
        assert values(alerts_df, "monitor_name", "alert_target") == [
            (name, "apps") for name in failed_monitors
        ]

    def test_evaluates_conditions_only_on_check_date(self, spark, make_lake):
        rows = [
            pageview("a", day(-1), path="/a.mp3"),
            pageview("b", ab_tests=[experiment("signin_gate")]),
        ]
        runs_df = custom_monitors_isolated(
            spark, make_lake(pageview=rows), conditions=CONDITIONS, day=DAY
        )
        assert values(runs_df, "monitor_name", "total") == [
            ("banner_views", 0),
            ("gate_tests", 1),
            ("missing_column", None),
            ("strict_path", 1),
        ]


def test_single_day_jobs_check_yesterday_by_default(spark, make_lake):
    root = make_lake(
        pageview=[pageview("a", yesterday())],
        features=[make_feature(platforms=["ios"])],
        monitors=[make_monitor()],
    )
    assert values(catalogue_monitoring_run(spark, root), "total") == [(1,)]
    assert values(scheduler_start_queries(spark, root), "impressions") == [(1,)]
    assert values(
        single_monitor_run(spark, root, feature_id="card", platform_id="ios"), "actual"
    ) == [(1,)]


def test_duplicate_monitor_for_feature_platform_pair_is_reported_as_not_run(
    spark, root, tmp_path, caplog
):
    write_lake(root, monitors=[make_monitor(9, thresholds=[100])])
    catalogue_monitoring_run(spark, root, day=DAY, output=str(tmp_path))
    scheduler_start_queries(spark, root, day=DAY, output=str(tmp_path))
    for table in ("problems", "not_started"):
        assert values(
            spark.read.parquet(f"{tmp_path}/{table}").filter("problem = 'not_run'"),
            "monitor_id",
        ) == [(9,)]
    assert values(
        run_monitor(spark, root, feature_id="card", platform_id="ios", day=DAY),
        "expected",
    ) == [(1,)]
    assert "Monitor 9 is not run" in caplog.text


class TestAnUnreadableColumn:
    @pytest.fixture
    def root(self, spark, make_lake):
        """Create a lake with the path column stored as an integer. Only the 'quiet' monitor reads that column."""
        root = make_lake(
            features=[
                make_feature("card", ["ios"]),
                make_feature("quiet", ["ios"], 2),
                make_feature("bare", ["ios"], 3),
            ],
            monitors=[make_monitor(1), make_monitor(2, "quiet", skip_text=".mp3")],
        )
        valid_df = Lake(
            spark, make_lake(pageview=[pageview("a"), pageview("b")])
        ).pageviews
        valid_df.withColumn("path", F.lit(7)).write.mode("append").parquet(
            f"{root}/pageview.parquet"
        )
        return root

    def test_catalogue_run_alert_includes_root_cause(self, spark, root, output):
        outcomes_df = catalogue_monitoring_run(spark, root, day=DAY, output=output)
        assert values(outcomes_df, "feature_id", "outcome") == [
            ("bare", "error"),
            ("card", "ok"),
            ("quiet", "error"),
        ]
        (alert,) = spark.read.parquet(f"{output}/alerts").collect()
        assert (alert.feature_id, alert.reason) == ("quiet", "run_failed")
        assert (
            "INT32" in alert.error_text.rpartition("Caused by: ")[2]
            and "Caused by: " in alert.error_text
        )

    def test_single_run_fails_only_if_column_is_required(self, spark, root, output):
        for feature_id, expected_total in (("card", 2), ("quiet", None)):
            checks_df = run_monitor(
                spark,
                root,
                feature_id=feature_id,
                platform_id="ios",
                day=DAY,
                output=output,
            )
            assert values(checks_df, "actual") == [(expected_total,)]
        assert values(
            spark.read.parquet(f"{output}/monitor_alerts"), "monitor_id", "reason"
        ) == [(2, "run_failed")]

    def test_worker_alerts_once_for_failed_scheduled_query(self, spark, root, output):
        for _ in range(2):
            outcomes_df = run_cycle(
                spark,
                root,
                day=DAY,
                stage="PROD",
                now=utc_timestamp(day(1), hours=12),
                output=output,
            )
        expected_report = (
            "Monitoring ran successfully for card on ios. No problems were detected.\nTotalImpressionsIsGreaterThan: "
            "Actual impressions: 2 | Expected impressions: 1 | Percentage: 100% above the threshold."
        )
        assert values(outcomes_df) == [
            (DAY, "bare", "ios", "not_started", None, None, None),
            (DAY, "card", "ios", "passed", 2, expected_report, None),
            (DAY, "quiet", "ios", "run_failed", None, None, "ios"),
        ]
        assert values(Lake(spark, f"{output}/queue").states, "run_state") == [
            ("FAILED",),
            ("SUCCEEDED",),
        ]
        assert values(spark.read.parquet(f"{output}/worker/alerts"), "feature_id") == [
            ("quiet",)
        ]
        assert values(spark.read.parquet(f"{output}/worker/reports"), "message") == [
            (expected_report,)
        ]


class TestSqlMonitors:
    def test_invalid_query_reports_error_without_side_effects(
        self, spark, root, output
    ):
        spark.range(3).write.saveAsTable("guarded")
        expected_errors = {
            "DROP TABLE guarded": "PARSE_SYNTAX_ERROR",
            "WITH one AS (SELECT 1) INSERT INTO guarded SELECT * FROM one": "PARSE_SYNTAX_ERROR",
            "SELECT 1) INSERT INTO guarded (SELECT 1": "PARSE_SYNTAX_ERROR",
            "SELECT 'a', (SELECT max(id) FROM guarded)": "reads guarded",
            f"SELECT 'a', 1 FROM parquet.`{root}/monitors.parquet`": "it may read: pageview",
            "SELECT 1": "a label and a count",
            "SELECT 'a', 1.5": "'1.5', which is no integer",
            "SELECT 'a', NULL": "'null', which is no integer",
            "SELECT path, 1 DIV (browser_id - 1) FROM pageview": "DIVIDE_BY_ZERO",
        }
        valid_query = "WITH own AS (SELECT * FROM pageview WHERE received_date = :day) SELECT '{x}' n, '+2' n, 0 FROM own;"
        monitors = [
            *(SqlMonitor(query, query, [1]) for query in expected_errors),
            SqlMonitor("sound", valid_query, [5, 6]),
        ]
        results_df = sql_monitor_run(
            spark, root, monitors=monitors, day=DAY, output=output
        )

        assert values(results_df.filter("outcome != 'error'").drop("monitor_name")) == [
            (1, 6, 5, "passed"),
            (2, 6, 6, "check_failed"),
        ]
        actual_errors = dict(
            values(
                spark.read.parquet(f"{output}/sql_alerts"), "monitor_name", "error_text"
            )
        )
        assert actual_errors.pop("sound") is None
        assert {
            query: error
            for query, error in actual_errors.items()
            if expected_errors[query] not in error
        } == {}
        assert (len(actual_errors), spark.table("guarded").count()) == (
            len(expected_errors),
            3,
        )

    def test_rerun_overwrites_only_its_date_partition(self, spark, root, output):
        query = "SELECT browser_version, count(*) FROM pageview WHERE received_date = :day GROUP BY 1 -- all records"
        for check_date, threshold in ((day(-1), 9), (DAY, 9), (DAY, 1)):
            sql_monitor_run(
                spark,
                root,
                monitors=[SqlMonitor("all", query, [threshold])],
                day=check_date,
                output=output,
            )
        counts_df = spark.read.parquet(f"{output}/sql_counts")
        assert values(counts_df, "check_date", "label", "count") == [
            (day(-1), "1.0", 1),
            (DAY, None, 1),
            (DAY, "1.0", 2),
        ]
        assert values(spark.read.parquet(f"{output}/sql_alerts"), "check_date") == [
            (day(-1),)
        ]
