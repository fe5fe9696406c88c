"""Test that rerunning a job into its existing output directory matches a fresh run after the input changes."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from dipwatch import jobs
from tests.arguments import get_job_arguments
from tests.compare import assert_same_rows, collect_rows
from tests.lakes import (
    utc_timestamp,
    day,
    make_feature,
    message,
    make_monitor,
    pageview,
    make_request,
    result,
    make_state,
    write_lake,
)

RERUN_JOBS = [
    jobs.execution_state_upsert,
    jobs.incremental_counts_merge,
    jobs.pageview_latest_records,
    jobs.requeue_pending_requests,
    jobs.decode_requests,
    jobs.stored_result_summaries,
    jobs.catalogue_monitoring_run,
    jobs.daily_monitoring_run,
    jobs.scheduler_start_queries,
    jobs.sampled_monitor_preview,
]

# These jobs overwrite date partitions, so they also reflect deleted input rows. Merge jobs never delete.
OVERWRITE_JOBS = [
    jobs.monitor_impression_extract,
    jobs.counts_result_files,
    jobs.approx_reach_rollup,
    jobs.pageview_day_partitions,
]


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    """Run the jobs concurrently, yielding a future per job for its initial, rerun and fresh results."""

    def run_scenario(job, base_dir):
        def run_and_collect(output):
            return collect_rows(
                job(
                    spark, root, output=f"{base_dir}/{output}", **get_job_arguments(job)
                )
            )

        root = write_lake(base_dir / "lake", pageview=[pageview("withdrawn", day(-1))])
        (file_to_truncate,) = Path(root, "pageview.parquet").iterdir()
        write_lake(
            root,
            pageview=[pageview("a"), pageview("b", day(-20))],
            features=[make_feature()],
            monitors=[make_monitor()],
            queue_messages=[
                message(1, make_request("e1")),
                message(2, make_request("e2")),
            ],
            execution_states=[make_state(1, "e1", "RUNNING", utc_timestamp(day(-11)))],
        )
        initial_rows = run_and_collect("used")
        if job in OVERWRITE_JOBS:
            pq.write_table(
                pq.read_table(file_to_truncate).slice(0, 0), file_to_truncate
            )
        write_lake(
            root,
            pageview=[pageview(f"late{i}", day(-20 * (i % 2))) for i in range(40)],
            queue_messages=[
                message(3, make_request("e2"), sent_at=utc_timestamp(hours=13))
            ],
            execution_states=[
                make_state(2, "e1", "FAILED", utc_timestamp(day(-11), hours=1))
            ],
            execution_rows=result("e1", ["1.0", "5"]),
        )
        return initial_rows, run_and_collect("used"), run_and_collect("fresh")

    with ThreadPoolExecutor(6) as pool:
        yield {
            job: pool.submit(run_scenario, job, tmp_path_factory.mktemp("rerun"))
            for job in RERUN_JOBS + OVERWRITE_JOBS
        }


@pytest.mark.parametrize("job", RERUN_JOBS + OVERWRITE_JOBS)
def test_rerun_matches_fresh_run(runs, job):
    initial_rows, rerun_rows, fresh_rows = runs[job].result()
    assert sorted(map(str, initial_rows)) != sorted(map(str, fresh_rows))
    assert_same_rows(rerun_rows, fresh_rows)
