"""Small synthetic tables that cover edge cases in the input data.

Some strings are deliberately malformed. Values are drawn from small pools, so ties, duplicates and exact
boundary values are common. Keys are skewed: one pageview ID and one execution ID each get a third of the rows.
"""

import random
from datetime import datetime, timedelta

from tests.lakes import (
    utc_timestamp,
    day,
    make_event,
    experiment,
    make_feature,
    message,
    make_monitor,
    pageview,
    make_request,
    result,
    make_state,
)

DAYS = [day(offset) for offset in range(-20, 3) if offset != -9]
VERSIONS = [
    "1.0",
    "1.0",
    "1.1",
    "1.1",
    "2.0",
    None,
    "",
    "null",
    " 1.0",
    'a "b", c',
    "two\nlines",
    "β",
    "\U0001f600",
]
DEVICES = (
    ["IOS_PHONE"] * 4
    + ["ANDROID_TAB"] * 4
    + ["ANDROID_IOS", "KIOSK", " ios ", "İOS", "", None]
)
PATHS = [
    "/news/a",
    "/news/a?x=1?y",
    "/news/a/",
    "/a.mp3",
    "/a.MP3",
    "/live/\U0001f600",
    "?q",
    "",
    None,
    "/～",
]
TEST_NAMES = [
    "epic",
    "big_epic",
    " EPIC ",
    "banner",
    "signin_gate",
    "ep",
    "ic",
    "a%b",
    "É",
    "é",
    "",
    None,
]
TYPES = ["APP_EPIC"] * 4 + ["APP_BANNER", "app_epic ", "true", "", None]
ACTIONS = ["VIEW", "VIEW", "VIEW", "INSERT", "INSERT", "CLICK", "view", None]
MICROSECOND = timedelta(microseconds=1)

FEATURES = [
    make_feature("appeal_card", None, 2),
    make_feature("banner", ["android", None, "ios", "android", "web"], 1),
    make_feature("idle", [], 2),
    make_feature("", ["ios"], 2),
    make_feature("bare", None, 7),
]
NO_EVENT = {"component_type": None, "component_action": None}
MONITORS = [
    make_monitor(
        1, "appeal_card", "android", thresholds=[3, None, 0, 3, -1, 2_000_000_000]
    ),
    make_monitor(
        2,
        "appeal_card",
        "ios",
        test_text="epic",
        test_completed=True,
        skip_text=".mp3",
        thresholds=[8, 12],
    ),
    make_monitor(63, "appeal_card", "ios", thresholds=[5]),
    make_monitor(
        64,
        "banner",
        "ios",
        test_text="ep",
        test_completed=False,
        skip_text="\U0001f600",
        **NO_EVENT,
    ),
    make_monitor(
        -1,
        "banner",
        "android",
        device_text="",
        test_text="",
        test_completed=True,
        thresholds=[],
        **NO_EVENT,
    ),
    make_monitor(
        -65,
        "banner",
        "web",
        device_text=" IOS",
        test_text="É",
        test_completed=True,
        component_type="true",
    ),
    make_monitor(
        2**63 - 1,
        "idle",
        "ios",
        test_text="ep ic",
        test_completed=False,
        component_action=None,
    ),
    make_monitor(
        -(2**63), "", "ios", test_text="a%b", component_type="", thresholds=[2]
    ),
    make_monitor(7, "gone", "IOS", skip_text="", thresholds=[0]),
    make_monitor(
        8, "gone", "android", test_completed=False, component_type="APP_BANNER"
    ),
]
RELEASES = [
    ("ios", "1.0", utc_timestamp(day(-30))),
    ("ios", "1.1", utc_timestamp(day(-12), hours=10)),
    ("ios", "2.0", utc_timestamp(day(-12), hours=10)),
    ("ios", "1.1", utc_timestamp(day(-2))),
    ("IOS", "β", utc_timestamp(day(-5))),
    ("android", "1.0", utc_timestamp(day(-15), hours=12)),
    ("android", "never", utc_timestamp(day(-6))),
    ("android", "", utc_timestamp(day(9))),
    ("", "null", utc_timestamp(day(-4))),
]
INCIDENTS = [
    (1, -5, -3),
    (1, -4, 0),
    (2, -2, -6),
    (64, -30, None),
    (-1, -1, None),
    (8, -9, -9),
    (999, -3, -1),
]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every table, keyed by table name. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    return {
        "pageview": _add_duplicates(rng, [_make_pageview(rng) for _ in range(1400)]),
        "features": FEATURES,
        "monitors": MONITORS,
        "queue_messages": _add_duplicates(
            rng, [_make_message(rng, index) for index in range(400)]
        ),
        "execution_states": _add_duplicates(
            rng, [_make_state(rng, index) for index in range(400)]
        ),
        "execution_rows": _add_duplicates(
            rng, [row for index in range(35) for row in _make_result(rng, index)]
        ),
        "threshold_edits": [_make_edit(rng, index) for index in range(40)],
        "app_releases": [
            {
                "release_id": release_id,
                "platform_id": platform,
                "browser_version": version,
                "released_at": released_at,
            }
            for release_id, (platform, version, released_at) in enumerate(RELEASES)
        ],
        "incidents": [
            {
                "incident_id": incident_id,
                "monitor_id": monitor_id,
                "first_date": day(first_offset),
                "last_date": None if last_offset is None else day(last_offset),
            }
            for incident_id, (monitor_id, first_offset, last_offset) in enumerate(
                INCIDENTS
            )
        ],
    }


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _make_skewed_id(rng: random.Random, prefix: str, cardinality: int) -> str:
    return f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(cardinality)}"


def _random_jitter(rng: random.Random) -> timedelta:
    return rng.choice([-1, 0, 0, 1]) * MICROSECOND


def _make_pageview(rng: random.Random) -> dict:
    choice = rng.choice
    received_date = rng.choice(DAYS)
    received_at = utc_timestamp(
        received_date, hours=choice([0, 9, 10, 10, 10.25, 11, 12, 23.75])
    ) + _random_jitter(rng)
    lag = timedelta(
        minutes=choice([0, 0, 15, 45, 120, -5, 720, 1440, 5000])
    ) + _random_jitter(rng)
    ab_tests = [
        experiment(
            choice(TEST_NAMES),
            choice([True, False, None]),
            choice(["a"] * 9 + ["b", None]),
        )
        for _ in range(4)
    ]
    events = [make_event(choice(TYPES), choice(ACTIONS)) for _ in range(7)] + [
        {"component": None, "action": "VIEW"}
    ]
    return pageview(
        choice([_make_skewed_id(rng, "p", 700)] * 20 + [None, ""]),
        received_date,
        received_at=received_at,
        event_at=choice(
            [received_at - lag] * 12 + [None, utc_timestamp(day(-19789)) - lag]
        ),
        browser_id=choice([-7, None, *(rng.randrange(150) for _ in range(3))]),
        browser_version=choice(VERSIONS),
        device_type=choice(DEVICES),
        country_code=choice(["GB"] * 5 + ["gb", "", None]),
        path=choice([*PATHS, f"/news/{rng.randrange(12)}"]),
        previous_page_view_id=choice([None, None, _make_skewed_id(rng, "p", 800)]),
        ab_tests=choice(
            [None, *(rng.choices([*ab_tests, None], k=size) for size in range(6))]
        ),
        component_events=choice(
            [None, *(rng.choices([*events, None], k=size) for size in range(9))]
        ),
    )


def _random_queue_time(rng: random.Random) -> datetime:
    return utc_timestamp(
        day(rng.choice([-17, -16, -6, 0])),
        seconds=rng.choice([-600, -30, 0, 30, 570, 600, 4000]),
    )


def _make_message(rng: random.Random, message_id: int) -> dict:
    choice = rng.choice
    feature_id = choice(
        ["appeal_card"] * 4 + ["banner", "bare", "", "gone", "Appeal_card", 7]
    )
    body = make_request(
        _make_skewed_id(rng, "e", 50),
        feature_id,
        choice(["ios", "android"] * 4 + ["web", "IOS", None]),
    )
    body = choice(
        [body] * 20 + [body[:-1], f"[{body}]", f"{body} x", body.replace('"', "'"), ""]
    )
    return message(
        message_id,
        body,
        choice(["PROD", "PROD", "CODE", "prod", None]),
        _random_queue_time(rng),
    )


def _make_state(rng: random.Random, state_id: int) -> dict:
    run_state = rng.choice(
        ["SUCCEEDED"] * 5 + ["FAILED", "CANCELLED", "RUNNING", "succeeded", None]
    )
    execution_id = rng.choice([_make_skewed_id(rng, "e", 42)] * 30 + ["unasked"])
    row = make_state(
        state_id, execution_id, run_state, _random_queue_time(rng) + _random_jitter(rng)
    )
    return row | {"scanned_bytes": rng.choice([None, rng.randrange(2**40)])}


def _make_result(rng: random.Random, execution_index: int) -> list[dict]:
    counts = [
        "0",
        "1",
        "3",
        "+7",
        "-2",
        "007",
        "2147483647",
        "-2147483648",
        "0" * 30 + "5",
    ]
    if execution_index % 4 == 3:
        counts += ["2147483648", " 1", "1\n", "1.0", "n/a", "", "+", "٣", None]
    rows = [
        [rng.choice(VERSIONS), rng.choice(counts), "extra"]
        for _ in range(rng.randrange(5))
    ]
    return result(
        f"e{execution_index}", *rows, *([["short"], []] if execution_index == 5 else [])
    )


def _make_edit(rng: random.Random, edit_id: int) -> dict:
    return {
        "edit_id": edit_id,
        "monitor_id": rng.choice([1, 2, 64, 999]),
        "edited_at": utc_timestamp(day(rng.choice([-25, -10, -4, 0])), hours=12)
        + _random_jitter(rng),
        "threshold": rng.choice([None, 0, -3, 2, 9, 500]),
    }
