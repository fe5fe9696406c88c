"""End-to-end monitoring cycle: the scheduler enqueues requests, and the worker processes them once they are due."""

import time
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dipwatch.functions.requests import FIRST_DELAY
from dipwatch.operators.catalogue import PAIR
from dipwatch.plans.scheduler import start_executions
from dipwatch.settings import DEFAULT_STAGE, yesterday
from dipwatch.sources.lake import Lake
from dipwatch.sources.outputs import read_output
from dipwatch.sources.scratch import materialize, create_scratch_path
from dipwatch.streaming.worker import OUTCOMES_SCHEMA, worker_queue_run

NOT_STARTED = "not_started"


def run_cycle(
    spark: SparkSession,
    root: str,
    *,
    day: date | None = None,
    stage: str = DEFAULT_STAGE,
    now: datetime | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run the scheduler for one day (default: yesterday), then run the worker on its requests.

    The scheduler writes to ``queue`` and the worker to ``worker`` under the output directory. ``now`` is the
    timezone-aware start time to record. It defaults to the current time, in which case the worker waits for the
    initial delay to elapse.
    """
    lake = Lake(spark, root)
    output = output or create_scratch_path(spark, "cycle")
    return run_scheduler_and_worker(
        lake,
        lake.pageviews,
        day or yesterday(),
        stage,
        output,
        now or datetime.now(timezone.utc),
    )


def run_scheduler_and_worker(
    lake: Lake, pageviews: DataFrame, day: date, stage: str, output: str, now: datetime
) -> DataFrame:
    """Run the scheduler and worker, and return each listed pair's ``outcome``, ``total``, ``report`` and ``alert_target``.

    A pair without a monitor is 'not_started'. A monitor that fails on these pageviews ends as 'run_failed' with an
    alert, without affecting the others. Both steps are idempotent, so an interrupted cycle can be rerun.
    """
    spark = lake.spark
    queue_path = f"{output}/queue"
    worker_path = f"{output}/worker"
    pairs = start_executions(lake, pageviews, day, stage, queue_path, now)
    due_at = now + timedelta(microseconds=FIRST_DELAY)
    time.sleep(max(due_at.timestamp() - time.time(), 0))
    worker_queue_run(
        spark, lake.root, queue_root=queue_path, now=due_at, output=worker_path
    )

    outcomes = read_output(
        spark, f"{worker_path}/outcomes", f"execution_id string, {OUTCOMES_SCHEMA}"
    )
    alerts, reports = (
        read_output(
            spark, f"{worker_path}/{table}", "message_id bigint, message string"
        )
        for table in ("alerts", "reports")
    )
    result = (
        pairs.join(outcomes, "execution_id", "left")
        .join(alerts.union(reports), "message_id", "left")
        .select(
            "check_date",
            *PAIR,
            F.when(F.col("monitor_id").isNull(), NOT_STARTED)
            .otherwise(F.col("outcome"))
            .alias("outcome"),
            "total",
            F.when(F.col("total").isNotNull(), F.col("message")).alias("report"),
            "alert_target",
        )
    )
    # Spark treats two reads of the same path as identical, so results of two cycles must be materialized to be combined.
    return materialize(result, "cycle-outcomes")
