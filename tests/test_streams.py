"""Streaming jobs match the batch results regardless of micro-batch boundaries and restarts."""

from datetime import timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from dipwatch.sources import lake
from dipwatch.sources.store import Store
from dipwatch.streaming import runner, worker
from dipwatch.streaming.completion import PAIRINGS, stream_request_completion
from dipwatch.streaming.counts import (
    SEEN_BY_MONITOR,
    SEEN_BY_PERIOD,
    stream_daily_totals,
    stream_sliding_impressions,
)
from dipwatch.streaming.crossings import ARRIVALS, stream_threshold_crossing
from dipwatch.streaming.runner import Pace, run_stream
from dipwatch.streaming.silence import stream_silence_gaps
from dipwatch.streaming.versions import stream_new_versions
from dipwatch.streaming.worker import worker_queue_run
from tests.compare import assert_matches_sql, values
from tests.lakes import (
    utc_timestamp,
    day,
    make_feature,
    message,
    make_monitor,
    pageview,
    make_request,
    make_state,
    write_lake,
)
from tests.odd_tables import make_edge_case_tables

STREAMED_TABLES = {
    stream_daily_totals: ["pageview"],
    stream_sliding_impressions: ["pageview"],
    stream_threshold_crossing: ["pageview"],
    stream_silence_gaps: ["pageview"],
    stream_new_versions: ["pageview"],
    stream_request_completion: ["queue_messages", "execution_states"],
    worker_queue_run: ["queue_messages"],
}


def run_until_a_batch_is_handled(rows, handle, *settings):
    """Fail the stream after a micro-batch is processed but before it is committed to the checkpoint."""

    def handle_then_fail(batch_df, batch_id):
        handle(batch_df, batch_id)
        raise InterruptedError("stopped by the test")

    run_stream(rows, handle_then_fail, *settings)


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_out_of_order_and_replayed_batches_match_batch_result(
    spark, make_lake, output, monkeypatch, job
):
    tables = make_edge_case_tables(seed=1)
    first, second, third = (
        {name: tables[name][part::3] for name in STREAMED_TABLES[job]}
        for part in range(3)
    )
    root = make_lake(**tables | first)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(runner, "run_stream", run_until_a_batch_is_handled)
        patch.setattr(worker, "run_stream", run_until_a_batch_is_handled)
        job(spark, root, output=output)

    write_lake(root, **second)
    write_lake(root, **third)
    assert_matches_sql(
        job(spark, root, output=output, pace=Pace(files_per_batch=1)), job, root
    )
    assert Path(output, "_checkpoint", "commits", "2").exists()
    assert_matches_sql(job(spark, root, output=output), job, root)


def test_backlog_is_processed_in_size_limited_batches(
    spark, make_lake, output, monkeypatch
):
    monkeypatch.setattr(lake, "BATCH_BYTES", 1)
    root = write_lake(make_lake(pageview=[pageview("a")]), pageview=[pageview("b")])
    assert values(stream_new_versions(spark, root, output=output), "records") == [(2,)]
    assert Path(output, "_checkpoint", "commits", "1").exists()


def test_late_record_splits_gap_and_updates_threshold_crossing(
    spark, make_lake, tmp_path
):
    def make_pageviews_at(*hours):
        return [
            pageview(str(hour), received_at=utc_timestamp(hours=hour)) for hour in hours
        ]

    def get_gaps():
        return values(
            stream_silence_gaps(spark, root, output=f"{tmp_path}/gaps"),
            "silent_from",
            "silent_until",
        )

    def get_crossings():
        return values(
            stream_threshold_crossing(spark, root, output=f"{tmp_path}/crossings"),
            "passed_at",
        )

    root = make_lake(pageview=make_pageviews_at(1, 5), monitors=[make_monitor()])
    assert (get_gaps(), get_crossings()) == (
        [(utc_timestamp(hours=1), utc_timestamp(hours=5))],
        [(utc_timestamp(hours=5),)],
    )
    write_lake(root, pageview=make_pageviews_at(2))
    assert (get_gaps(), get_crossings()) == (
        [(utc_timestamp(hours=2), utc_timestamp(hours=5))],
        [(utc_timestamp(hours=2),)],
    )


def test_late_future_and_null_event_times_are_quarantined(spark, make_lake, output):
    event_times = {
        "lagging": utc_timestamp(hours=8),
        "late": utc_timestamp(hours=7.9),
        "ahead": utc_timestamp(hours=10.1),
        "unknown": None,
    }
    root = make_lake(
        pageview=[
            pageview(name, event_at=event_time)
            for name, event_time in event_times.items()
        ]
    )
    assert (
        values(stream_sliding_impressions(spark, root, output=output), "impressions")
        == [(1,)] * 4
    )
    stream_sliding_impressions(spark, root, output=output)
    quarantine_df = spark.read.parquet(f"{output}/untimely_records")
    assert values(quarantine_df, "page_view_id", "path") == [
        (name, "/news/a") for name in ("ahead", "late", "unknown")
    ]


def test_terminal_state_after_midnight_completes_previous_day_request(
    spark, make_lake, output
):
    root = make_lake(
        queue_messages=[
            message(1, make_request("e1"), sent_at=utc_timestamp(day(1), minutes=-5))
        ]
    )
    assert values(
        stream_request_completion(spark, root, output=output), "timed_out"
    ) == [(True,)]
    write_lake(
        root,
        execution_states=[
            make_state(1, "e1", "FAILED", utc_timestamp(day(1), minutes=5))
        ],
    )
    assert values(
        stream_request_completion(spark, root, output=output), "timed_out"
    ) == [(False,)]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (stream_daily_totals, SEEN_BY_MONITOR),
        (stream_sliding_impressions, SEEN_BY_PERIOD),
        (stream_threshold_crossing, ARRIVALS),
        (stream_request_completion, PAIRINGS),
    ],
)
def test_batch_appends_only_new_rows_and_cleans_up_scratch_dirs(
    spark, make_lake, output, job, table
):
    def make_tables(*record_ids):
        return {
            "pageview": [pageview(str(record_id)) for record_id in record_ids],
            "queue_messages": [
                message(record_id, make_request(f"e{record_id}"))
                for record_id in record_ids
            ],
        }

    root = make_lake(monitors=[make_monitor()], **make_tables(1))
    scratch_root = Path(spark.conf.get("spark.checkpoint.dir"))
    dirs_before = set(scratch_root.glob("dipwatch-*"))
    job(spark, root, output=output)
    before_df = Store(spark, output).read(table)
    job(spark, write_lake(root, **make_tables(1, 2)), output=output)
    after_df = Store(spark, output).read(table)
    assert set(before_df.inputFiles()) < set(after_df.inputFiles())
    assert (after_df.count(), set(scratch_root.glob("dipwatch-*"))) == (
        2 * before_df.count(),
        dirs_before,
    )


class TestWorker:
    @pytest.fixture
    def waiting_root(self, make_lake):
        """Create a lake with a message due 30 seconds after noon for an execution that is still running."""
        return make_lake(
            queue_messages=[message(1, make_request("e1"))] * 2,
            execution_states=[make_state(1, "e1", "RUNNING")],
            features=[make_feature()],
        )

    def test_message_has_no_outcome_until_due(self, spark, waiting_root, output):
        assert worker_queue_run(
            spark, waiting_root, now=utc_timestamp(hours=12, seconds=29), output=output
        ).isEmpty()
        write_lake(
            waiting_root,
            execution_states=[
                make_state(2, "e1", "FAILED", utc_timestamp(hours=12, seconds=30))
            ],
        )
        for seconds in (30, 31):
            outcomes_df = worker_queue_run(
                spark,
                waiting_root,
                now=utc_timestamp(hours=12, seconds=seconds),
                output=output,
            )
            assert values(outcomes_df, "outcome") == [("run_failed",)]
        assert spark.read.parquet(f"{output}/alerts").count() == 1

    def test_running_worker_processes_due_message_without_new_files(
        self, spark, waiting_root, output, monkeypatch
    ):
        clock = Mock(
            now=Mock(
                side_effect=[
                    utc_timestamp(hours=12),
                    utc_timestamp(hours=12),
                    utc_timestamp(hours=13),
                ]
            )
        )
        monkeypatch.setattr(worker, "datetime", clock)
        monkeypatch.setattr(
            worker, "time", Mock(sleep=Mock(side_effect=[None, InterruptedError]))
        )
        with pytest.raises(InterruptedError):
            worker_queue_run(
                spark, waiting_root, output=output, pace=Pace(every_seconds=60)
            )
        assert values(spark.read.parquet(f"{output}/outcomes"), "outcome") == [
            ("requeued",)
        ]

    def test_routes_messages_to_sinks_by_outcome(self, spark, odd_root, output):
        outcomes_df = worker_queue_run(spark, odd_root, output=output)

        def get_message_ids(*outcomes):
            return values(
                outcomes_df.filter(outcomes_df.outcome.isin(*outcomes)), "message_id"
            )

        quarantine_df, retries_df = (
            spark.read.parquet(f"{output}/{table}")
            for table in ("quarantine", "retries")
        )
        assert values(
            spark.read.parquet(f"{output}/alerts"), "message_id"
        ) == get_message_ids("run_failed", "check_failed")
        assert values(
            quarantine_df.dropna(subset=["body", "reason"]), "message_id"
        ) == get_message_ids("dropped", "error")
        assert values(retries_df, "retry_of") == get_message_ids("requeued")
        assert {
            due_at - sent_at
            for sent_at, due_at in values(retries_df, "sent_at", "due_at")
        } == {timedelta(seconds=180)}

    def test_batch_scans_messages_states_and_outcomes_once(
        self, spark, waiting_root, output, monkeypatch
    ):
        sc = spark.sparkContext
        read_counters = {
            table: sc.accumulator(0)
            for table in ("queue_messages", "execution_states", "outcomes")
        }
        cached_before = set(sc._jsc.getPersistentRDDs())
        original_open = lake.Lake._open
        original_append_new = worker.append_new

        def track_reads(rows, table):
            if (counter := read_counters.get(table)) is None:
                return rows
            return rows.filter(
                F.udf(lambda _: counter.add(1) or True, "boolean").asNondeterministic()(
                    rows[0]
                )
            )

        monkeypatch.setattr(
            lake.Lake, "_open", lambda *args: track_reads(original_open(*args), args[2])
        )
        monkeypatch.setattr(
            worker,
            "append_new",
            lambda *args: track_reads(
                original_append_new(*args), Path(args[1]).parent.name
            ),
        )
        worker_queue_run(spark, waiting_root, output=output)
        assert [counter.value for counter in read_counters.values()] == [2, 1, 1]
        assert set(sc._jsc.getPersistentRDDs()) <= cached_before

    def test_one_outcome_per_message_with_duplicates_and_nulls(
        self, spark, make_lake, output
    ):
        messages = [
            message(1, make_request("e1"), stage=None),
            message(2, make_request("e2")),
            message(3, ""),
        ]
        states = [
            make_state(1, "e1", "FAILED"),
            make_state(2, "e2", "FAILED"),
            make_state(3, "e2", None),
            make_state(4, None, "FAILED"),
        ]
        root = make_lake(
            queue_messages=messages * 2,
            execution_states=states * 2,
            features=[make_feature()],
        )
        worker_queue_run(spark, root, output=output)
        write_lake(root, queue_messages=[*messages, message(4, make_request(None))])
        assert values(
            worker_queue_run(spark, root, output=output),
            "message_id",
            "outcome",
            "alert_target",
        ) == [
            (1, "run_failed", "testing-alerts"),
            (2, "requeued", None),
            (3, "dropped", None),
            (4, "dropped", None),
        ]
        assert values(
            spark.read.parquet(f"{output}/quarantine"), "message_id", "body"
        ) == [(3, ""), (4, make_request(None))]

    def test_requeued_message_finds_completed_execution(self, spark, make_lake, output):
        root = make_lake(
            queue_messages=[message(1, make_request("e1"))],
            execution_states=[
                make_state(1, "e1", "RUNNING"),
                make_state(2, "e1", "SUCCEEDED", utc_timestamp(hours=12, minutes=2)),
            ],
            features=[make_feature()],
            monitors=[make_monitor()],
        )
        worker_queue_run(spark, root, output=output)
        spark.read.parquet(f"{output}/retries").write.mode("append").parquet(
            f"{root}/queue_messages.parquet"
        )
        assert values(worker_queue_run(spark, root, output=output), "outcome") == [
            ("check_failed",),
            ("requeued",),
        ]

    def test_restart_writes_pending_alert_even_if_execution_state_changes(
        self, spark, make_lake, output, monkeypatch
    ):
        def fail_write(*_):
            raise InterruptedError("stopped by the test")

        root = make_lake(
            queue_messages=[message(1, make_request("e1"))],
            execution_states=[make_state(1, "e1", "FAILED")],
            features=[make_feature()],
        )
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            patch.setattr(worker, "write_together", fail_write)
            worker_queue_run(spark, root, output=output)
        write_lake(root, execution_states=[make_state(2, "e1", "RUNNING")])
        assert values(worker_queue_run(spark, root, output=output), "outcome") == [
            ("run_failed",)
        ]
        assert values(spark.read.parquet(f"{output}/alerts"), "reason") == [
            ("run_failed",)
        ]
