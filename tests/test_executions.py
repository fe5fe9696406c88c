"""Tests for request encoding and decoding, and for the tables written by the queue jobs."""

import json
from datetime import timedelta

from pyspark.sql import functions as F

from dipwatch import Lake
from dipwatch.executions.requests import decode_requests, requeue_pending_requests
from dipwatch.executions.results import (
    alert_outbox,
    recheck_stored_executions,
    stored_result_summaries,
)
from dipwatch.functions.requests import request_body
from dipwatch.operators.requests import REQUEST_COLUMNS, decode
from tests.compare import values
from tests.lakes import (
    utc_timestamp,
    make_feature,
    message,
    make_monitor,
    make_request,
    result,
    make_state,
    write_lake,
)

VALID_BODY = make_request("e1")

# Synthetic request bodies, deliberately malformed.
MALFORMED_BODIES = [
    "",
    "null",
    "not JSON",
    VALID_BODY[:-1],
    VALID_BODY + "}",
    VALID_BODY + "]",
    VALID_BODY + " trailing",
    VALID_BODY + ",1",
    VALID_BODY + ",1]",
    VALID_BODY + VALID_BODY,
    f"[{VALID_BODY}]",
    json.dumps(VALID_BODY),
    "\N{BYTE ORDER MARK}" + VALID_BODY,
    "/* note */" + VALID_BODY,
    VALID_BODY.replace('"', "'"),
    VALID_BODY.replace("featureId", "featureid"),
    VALID_BODY.replace('"e1"', '"e1",'),
    VALID_BODY.replace('"e1"', '"e1", "more": NaN'),
    VALID_BODY.replace('"e1"', '"e1", "more": 01'),
    VALID_BODY.replace("e1", "e\t1"),
    VALID_BODY.replace("e1", r"e\x31"),
    *(
        make_request("e1", feature_id=value)
        for value in (7, None, True, ["card"], {"id": "card"})
    ),
    json.dumps(
        {
            "monitoringEvent": [{"featureId": "card", "platformId": "ios"}],
            "queryExecutionId": "e1",
        }
    ),
]
EXECUTION_IDS_BY_BODY = {
    f" \r\n{VALID_BODY}\t": "e1",
    VALID_BODY.replace("e1", r"e\n\"").replace("featureId", r"feature\u0049d"): 'e\n"',
    VALID_BODY.replace(
        '"e1"', '"e1", "more": [1e999, {"queryExecutionId": 2}], "QueryExecutionId": 3'
    ): "e1",
    make_request(""): "",
    make_request("null"): "null",
    make_request("\U0001f600" * 100): "\U0001f600" * 100,
}


def make_queue_messages(*bodies):
    return [message(message_id, body) for message_id, body in enumerate(bodies)]


def test_decode_requires_strict_json_with_three_string_ids(spark, make_lake):
    decoded_df = decode(
        Lake(
            spark,
            make_lake(
                queue_messages=make_queue_messages(
                    *MALFORMED_BODIES, *EXECUTION_IDS_BY_BODY
                )
            ),
        ).messages
    )
    assert (
        dict(values(decoded_df, "body", "execution_id"))
        == dict.fromkeys(MALFORMED_BODIES) | EXECUTION_IDS_BY_BODY
    )


def test_request_round_trip_preserves_ids(spark, make_lake):
    requests_df = decode(
        Lake(
            spark, make_lake(queue_messages=make_queue_messages(*EXECUTION_IDS_BY_BODY))
        ).messages
    )
    assert values(
        decode(requests_df.select(request_body().alias("body"))), *REQUEST_COLUMNS
    ) == values(requests_df, *REQUEST_COLUMNS)


def test_writes_rejected_messages_with_body_and_reason(spark, make_lake, output):
    verdicts_by_body = {
        "{": "malformed",
        make_request("e1", "other"): "unknown_feature",
        make_request("e1", platform_id="web"): "unknown_platform",
        make_request("e1", platform_id="android"): "unsupported_pair",
    }
    root = make_lake(
        queue_messages=make_queue_messages(VALID_BODY, *verdicts_by_body),
        features=[make_feature()],
        monitors=[make_monitor()],
    )
    decode_requests(spark, root, output=output)
    assert values(spark.read.parquet(f"{output}/requests"), *REQUEST_COLUMNS) == [
        ("e1", "card", "ios")
    ]
    assert (
        dict(
            values(spark.read.parquet(f"{output}/rejected_messages"), "body", "verdict")
        )
        == verdicts_by_body
    )


def test_queues_one_retry_per_delivery_time(spark, make_lake, output):
    root = make_lake(
        queue_messages=[message(1, VALID_BODY, stage=None)], monitors=[make_monitor()]
    )
    for _ in range(2):
        assert requeue_pending_requests(spark, root, output=output).count() == 1
    write_lake(
        root,
        queue_messages=[
            message(2, VALID_BODY, stage=None, sent_at=utc_timestamp(hours=13))
        ],
    )
    retry_delay = timedelta(seconds=30 + 180)
    assert values(requeue_pending_requests(spark, root, output=output), "attempts") == [
        (2,)
    ]
    assert values(
        spark.read.parquet(f"{output}/retry_outbox"), "attempts", "next_due_at"
    ) == [
        (1, utc_timestamp(hours=12) + retry_delay),
        (2, utc_timestamp(hours=13) + retry_delay),
    ]


def test_outbox_appends_new_alerts_without_duplicates(spark, make_lake, output):
    root = make_lake(
        queue_messages=make_queue_messages(VALID_BODY),
        monitors=[make_monitor()],
        execution_states=[make_state(1, "e1", "FAILED")],
    )
    alert_outbox(spark, root, output=output)
    write_lake(
        root,
        queue_messages=[message(7, VALID_BODY), message(8, make_request("e2"))],
        execution_states=[make_state(2, "e2", "SUCCEEDED")],
    )
    alerts_df = alert_outbox(spark, root, output=output)
    assert values(alerts_df, "execution_id", "reason") == [
        ("e1", "run_failed"),
        ("e2", "check_failed"),
    ]


def test_malformed_results_are_reported_and_excluded_from_checks(
    spark, make_lake, output
):
    root = make_lake(
        queue_messages=make_queue_messages(
            *(make_request(f"e{index}") for index in range(3))
        ),
        monitors=[make_monitor()],
        execution_states=[
            make_state(index, f"e{index}", "SUCCEEDED") for index in range(3)
        ],
        execution_rows=result("e1", ["1.0", "5"])
        + result("e2", ["1.0", "5"], ["1.1", "n/a"]),
    )
    checked_df = recheck_stored_executions(spark, root, output=output)
    assert values(checked_df, "execution_id", "actual") == [("e0", 0), ("e1", 5)]
    assert values(
        spark.read.parquet(f"{output}/unreadable_executions"),
        "execution_id",
        "bad_rows",
    ) == [("e2", 1)]

    filtered_df = recheck_stored_executions(
        spark, root, feature_id="card", platform_id="ios", execution_id="e1"
    )
    assert values(filtered_df, "execution_id", "acceptable") == [("e1", True)]

    stored_result_summaries(spark, root, output=output)
    assert values(spark.read.parquet(f"{output}/bad_result_rows")) == [
        ("e2", 2, ["1.1", "n/a"])
    ]


def test_large_result_summary_is_complete_and_ordered(spark, make_lake):
    counts = range(2**31 - 10_000, 2**31)
    rows = result("e1", *([f"v{count}", str(count)] for count in counts))
    summaries_df = stored_result_summaries(
        spark, make_lake(execution_rows=rows[::-1] + rows[::3])
    )
    (summary,) = summaries_df.withColumn("lines", F.split("summary", "\n")).collect()
    assert (summary.data_rows, summary.total) == (len(counts), sum(counts))
    assert summary.lines == [f"v{count}: {count}" for count in counts]
