"""Builders for small input tables. All test data built with them is synthetic."""

import json
import uuid
from datetime import date, datetime, time, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dipwatch.sources.schemas import PAGEVIEW_FULL_SCHEMA, TABLE_SCHEMAS

DAY = date(2024, 3, 7)


def day(offset: int) -> date:
    """Return the date ``offset`` days after ``DAY``."""
    return DAY + timedelta(days=offset)


def utc_timestamp(on: date = DAY, **offset: float) -> datetime:
    """Return midnight UTC on the given date plus an offset given as ``timedelta`` keyword arguments."""
    return datetime.combine(on, time(), timezone.utc) + timedelta(**offset)


def write_lake(root: Path | str, **tables: list[dict]) -> str:
    """Append one Parquet file to each given table, creating it if needed. Create any other missing tables empty."""
    for name, schema in (TABLE_SCHEMAS | {"pageview": PAGEVIEW_FULL_SCHEMA}).items():
        table_dir = Path(root, f"{name}.parquet")
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            arrow_table = pa.Table.from_pylist(
                tables.get(name, []), to_arrow_schema(StructType.fromDDL(schema))
            )
            pq.write_table(arrow_table, table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(root)


def list_data_files(directory: Path | str) -> set[Path]:
    """List data files recursively. Spark generates new file names on every write, so rewrites are detectable."""
    return set(Path(directory).rglob("part-*"))


def make_event(
    component_type: str | None = "APP_EPIC", action: str | None = "VIEW"
) -> dict:
    return {"component": {"type": component_type, "id": "c1"}, "action": action}


def experiment(
    name: str | None, completed: bool | None = True, variant: str | None = "a"
) -> dict:
    return {"name": name, "variant": variant, "completed": completed}


def pageview(page_view_id: str | None, on: date = DAY, **columns: object) -> dict:
    """Build a pageview record with an ``APP_EPIC`` view on an iPhone. ``columns`` overrides the defaults."""
    return {
        "page_view_id": page_view_id,
        "received_date": on,
        "received_at": utc_timestamp(on, hours=10),
        "event_at": utc_timestamp(on, hours=10),
        "browser_id": 1,
        "browser_version": "1.0",
        "device_type": "IOS_PHONE",
        "country_code": "GB",
        "path": "/news/a",
        "component_events": [make_event()],
    } | columns


def make_feature(
    feature_id: str = "card",
    platforms: list[str | None] | None = None,
    list_no: int = 1,
) -> dict:
    return {"feature_id": feature_id, "list_no": list_no, "platforms": platforms}


def make_monitor(
    monitor_id: int = 1,
    feature_id: str = "card",
    platform_id: str = "ios",
    **columns: object,
) -> dict:
    """Build a monitor that requires more than one ``APP_EPIC`` view per day. ``columns`` overrides the defaults."""
    return {
        "monitor_id": monitor_id,
        "feature_id": feature_id,
        "platform_id": platform_id,
        "device_text": platform_id.upper(),
        "component_type": "APP_EPIC",
        "component_action": "VIEW",
        "thresholds": [1],
    } | columns


def make_request(
    execution_id: object, feature_id: object = "card", platform_id: object = "ios"
) -> str:
    monitoring_event = {"featureId": feature_id, "platformId": platform_id}
    return json.dumps(
        {"monitoringEvent": monitoring_event, "queryExecutionId": execution_id},
        indent=2,
    )


def message(
    message_id: int,
    body: str,
    stage: str | None = "PROD",
    sent_at: datetime | None = None,
) -> dict:
    sent_at = sent_at or utc_timestamp(hours=12)
    due_at = sent_at + timedelta(seconds=30)
    return {
        "message_id": message_id,
        "stage": stage,
        "sent_at": sent_at,
        "due_at": due_at,
        "body": body,
    }


def make_state(
    state_id: int,
    execution_id: str,
    run_state: str | None,
    changed_at: datetime | None = None,
) -> dict:
    changed_at = changed_at or utc_timestamp(hours=12)
    return {
        "state_id": state_id,
        "execution_id": execution_id,
        "changed_at": changed_at,
        "run_state": run_state,
    }


def result(execution_id: str, *rows: list[str | None]) -> list[dict]:
    """Build a stored query result: a header row followed by the given data rows."""
    numbered_rows = enumerate([["version", "count"], *rows])
    return [
        {"execution_id": execution_id, "row_no": row_no, "cells": cells}
        for row_no, cells in numbered_rows
    ]
