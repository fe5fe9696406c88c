"""Job arguments that make each job's output match its reference SQL."""

import inspect

from dipwatch import jobs
from dipwatch.plans.sql_monitors import SqlMonitor
from dipwatch.sources.loads import Load
from tests.lakes import DAY

# Synthetic test monitors. Some are intentionally invalid.
CONDITIONS = {
    "banner_views": "exists(component_events, e -> e.component.type = 'APP_BANNER' AND e.action = 'VIEW')",
    "missing_column": "screen_name = 'home'",
    "strict_path": "if(contains(path, '.mp3'), raise_error('Audio paths are not allowed'), path IS NOT NULL)",
    "gate_tests": "exists(ab_tests, t -> contains(t.name, 'signin_gate') AND t.completed)",
}
SQL_TABLES = ["pageview", "app_releases", "queue_messages"]
SQL_MONITORS = [
    SqlMonitor(
        "epic_clickers",
        """SELECT browser_version, count(DISTINCT browser_id) FROM pageview
        WHERE received_date = :day
            AND exists(component_events, e -> e.component.type = 'APP_EPIC' AND e.action = 'CLICK')
        GROUP BY 1""",
        [5, 500],
    ),
    SqlMonitor(
        "released_ios",
        """SELECT browser_version AS release, count(DISTINCT page_view_id) AS pageviews FROM pageview
        WHERE received_date = :day AND contains(device_type, 'IOS')
            AND browser_version IN (SELECT browser_version FROM app_releases WHERE platform_id = 'ios')
        GROUP BY 1""",
        [100],
    ),
    SqlMonitor(
        "queue_traffic",
        """SELECT stage, count(DISTINCT message_id) FROM queue_messages
        WHERE due_at >= timestamp_seconds(86400L * unix_date(:day))
            AND due_at < timestamp_seconds(86400L * (unix_date(:day) + 1))
        GROUP BY 1""",
        [20],
    ),
    SqlMonitor("no_rows", "SELECT browser_version, 1 FROM pageview WHERE false", [1]),
    SqlMonitor("text_count", "SELECT 'all', 'n/a'", [1]),
]
STATE_LOADS = [
    Load.parse(days)
    for days in ("2024-03-01..", "..2024-02-20", "2024-02-20..2024-03-01")
]
COUNT_LOADS = [
    Load.parse(days)
    for days in ("..2024-02-19", "2024-02-19..2024-03-04", "2024-03-04..")
]
RECORD_LOADS = [Load.parse(days) for days in ("2024-02-26..", "..2024-02-26")]

_JOB_ARGUMENTS = {
    jobs.custom_monitors_isolated: {"conditions": CONDITIONS},
    jobs.sql_monitor_run: {"monitors": SQL_MONITORS, "tables": SQL_TABLES},
    jobs.single_monitor_run: {"feature_id": "appeal_card", "platform_id": "android"},
    jobs.execution_state_upsert: {"loads": STATE_LOADS},
    jobs.incremental_counts_merge: {"loads": COUNT_LOADS},
    jobs.pageview_latest_records: {"loads": RECORD_LOADS},
}


def get_job_arguments(job: jobs.Job) -> dict[str, object]:
    """Return the job-specific arguments, plus ``DAY`` if the job takes a ``day`` parameter."""
    return _JOB_ARGUMENTS.get(job, {}) | (
        {"day": DAY} if "day" in inspect.signature(job).parameters else {}
    )
