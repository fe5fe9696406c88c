"""Every exact job against its plain SQL: on ordinary tables, on very odd ones, and before any traffic."""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest

from dipwatch.jobs import JOBS
from dipwatch.sql import load_sql, get_statement_path
from tests.arguments import get_job_arguments
from tests.compare import assert_same_rows, get_physical_plan, collect_rows, run_sql

# Each set of tables with the session settings it is tried under. No result may depend on them.
CASES = {
    "sample_root": {},
    "odd_root": {
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    },
    "idle_root": {},
}
CASE_CONF_KEY = "tests.case"


@pytest.fixture(scope="module")
def written_plans(spark):
    """The plan of every frame that is written, by case. A job's result is often just read back."""
    plans = defaultdict(list)
    frame = type(spark.range(0))
    writer_of = frame.write.fget

    def recording(rows):
        plans[rows.sparkSession.conf.get(CASE_CONF_KEY, None)].append(
            get_physical_plan(rows)
        )
        return writer_of(rows)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(frame, "write", property(recording))
        yield plans


@pytest.fixture(scope="module")
def runs(request, spark, written_plans):
    """The selected cases, started side by side because one small job leaves most cores idle."""

    def run(job, root, settings):
        session = spark.newSession()
        case = f"{job.__name__} on {root}"
        for key, value in (settings | {CASE_CONF_KEY: case}).items():
            session.conf.set(key, value)
        result = job(session, root, **get_job_arguments(job)).drop("error_text")
        return (
            collect_rows(result),
            run_sql(root, load_sql(job)),
            [get_physical_plan(result), *written_plans.pop(case, [])],
        )

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (job, tables): pool.submit(
            run, job, request.getfixturevalue(tables), CASES[tables]
        )
        for job, tables in ((case["job"], case["tables"]) for case in selected)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", CASES)
@pytest.mark.parametrize(
    "job", [job for job in JOBS if get_statement_path(job).exists()]
)
def test_job_agrees_with_its_sql(runs, job, tables):
    actual, expected, plans = runs.pop((job, tables)).result()
    assert_same_rows(actual, expected)
    assert not [
        step
        for step in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
        if step in "".join(plans)
    ]
