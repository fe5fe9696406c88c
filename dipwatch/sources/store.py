"""Parquet tables with atomic commits for incremental jobs.

A merge reads the table it updates, so it cannot safely overwrite files in place. Instead, Spark writes each
change to a new directory, and a load commits by publishing a small manifest (the pointer file) that lists each
partition's current directories and the input merged so far. If a job stops before committing, the previous
manifest remains current. A store supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dipwatch.operators.skew import broadcast_if_small, prefilter_by_keys
from dipwatch.sources import files
from dipwatch.sources.literals import create_empty_table
from dipwatch.sources.loads import Load
from dipwatch.sources.outputs import gathered
from dipwatch.sources.scratch import materialize, scratch_scope

# Date partition values, as strings.
Days = Collection[str]


@dataclass(frozen=True)
class Table:
    """Definition of a stored table, optionally partitioned by the date column ``day``.

    A ``summary`` table has a bounded number of rows per day, regardless of traffic volume.
    """

    name: str
    schema: str
    day: str | None = None
    summary: bool = False

    @property
    def columns(self) -> list[str]:
        """Column names in schema order."""
        return StructType.fromDDL(self.schema).names

    def days_of(self, df: DataFrame) -> Days:
        """Return the distinct partition dates in ``df``."""
        return {
            day
            for (day,) in df.select(F.col(self.day).cast("string")).distinct().collect()
        }


@dataclass(frozen=True)
class AppendResult:
    """The appended rows and the full input (``offered``), each with its partition dates."""

    rows: DataFrame
    days: Days
    offered: DataFrame
    offered_days: Days


def _find_partitions_to_rewrite(
    table: Table, merged: DataFrame, existing: DataFrame, key: str
) -> tuple[DataFrame, Days]:
    """Return the merged rows for partitions in which an existing row changed, and those partitions' dates."""
    row = F.struct(*table.columns)
    existing_day = F.col("known_day")
    before = existing.select(
        key, row.alias("known"), F.col(table.day).cast("string").alias("known_day")
    )
    diff = merged.join(before, key, "left").withColumn(
        "differs", ~row.eqNullSafe(F.col("known"))
    )
    diff = materialize(diff.select(*table.columns, existing_day, "differs"), "merged")
    changed_days = table.days_of(
        diff.filter("differs").select(existing_day.alias(table.day))
    )
    return (
        diff.filter(F.col("differs") | existing_day.isin(list(changed_days))).select(
            *table.columns
        ),
        changed_days,
    )


class Snapshot:
    """A version of a store's tables. Changes are invisible to other readers until the store commits them."""

    def __init__(
        self, spark: SparkSession, root: str, folders: dict[str, dict[str, list[str]]]
    ):
        self.spark = spark
        self.root = root
        self.folders = folders

    def read(self, table: Table, days: Days | None = None) -> DataFrame:
        """Read a table, scanning only the partitions in ``days`` if given."""
        day_dirs = self.folders.get(table.name, {})
        return self._scan(
            table,
            [
                path
                for day in day_dirs
                if days is None or day in days
                for path in day_dirs[day]
            ],
        )

    def append(self, table: Table, df: DataFrame) -> AppendResult:
        """Append ``df`` to a table."""
        new_dirs = self._write(table, df)
        self._point_to(table, new_dirs, dropped=())
        appended = self._scan(table, list(new_dirs.values()))
        return AppendResult(appended, set(new_dirs), appended, set(new_dirs))

    def append_unseen(
        self,
        table: Table,
        df: DataFrame,
        key: str,
        deduplicate_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> AppendResult:
        """Append the result of ``deduplicate_fn(df, existing)`` to a partitioned table.

        ``existing`` contains the stored rows with matching partition dates and ``key`` values. Other partitions are
        not read, and for small inputs the non-matching stored rows are not shuffled.
        """
        if not self.folders.get(table.name):
            return self.append(table, df)
        incoming = materialize(df.select(*table.columns), "offered")
        days = table.days_of(incoming)
        (existing,) = prefilter_by_keys(incoming, key, self.read(table, days))
        appended = self.append(table, deduplicate_fn(incoming, existing))
        return AppendResult(appended.rows, appended.days, incoming, days)

    def replace(self, table: Table, df: DataFrame, days: Days | None = None) -> None:
        """Drop the given partitions (all by default) and append ``df``, which may read from the dropped data."""
        dropped = self.folders.get(table.name, {}) if days is None else days
        self._point_to(table, self._write(table, df), dropped)

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        key: str,
        combine_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert ``df`` into a partitioned table; ``combine_fn`` reduces incoming and existing rows to one per key.

        New keys are appended, and a partition is rewritten only if one of its rows changes. Partitions with no
        matching keys are scanned for their key column only, and only matched keys go through the merge.
        """
        if not self.folders.get(table.name):
            self.append(table, combine_fn(df))
            return
        incoming = materialize(combine_fn(df).select(*table.columns), "incoming")
        (candidates,) = prefilter_by_keys(incoming, key, self.read(table))
        matched = materialize(
            candidates.select(key, table.day).join(incoming, key, "left_semi"),
            "held-keys",
        )
        matched_days = table.days_of(matched)
        if not matched_days:
            self.append(table, incoming)
            return
        matched_keys = broadcast_if_small(matched.select(key))
        existing = materialize(
            self.read(table, matched_days).join(matched_keys, key, "left_semi"), "known"
        )
        merged = combine_fn(
            incoming.join(matched_keys, key, "left_semi").unionByName(existing)
        )
        rewritten, changed_days = _find_partitions_to_rewrite(
            table, merged, existing, key
        )
        unmatched = (
            self.read(table, changed_days)
            .unionByName(incoming)
            .join(matched_keys, key, "left_anti")
        )
        self.replace(table, unmatched.unionByName(rewritten), changed_days)

    def _point_to(self, table: Table, new_dirs: dict[str, str], dropped: Days) -> None:
        retained = {
            day: folders
            for day, folders in self.folders.get(table.name, {}).items()
            if day not in dropped
        }
        self.folders[table.name] = retained | {
            day: [*retained.get(day, []), path] for day, path in new_dirs.items()
        }

    def _write(self, table: Table, df: DataFrame) -> dict[str, str]:
        write_dir = f"write=w{uuid.uuid4().hex}"
        path = f"{self.root}/{table.name}/{write_dir}"
        df = df.select(*table.columns)
        if table.day is None:
            df.write.parquet(path)
            return {"": write_dir}
        gathered(df, table.day, summary=table.summary).write.partitionBy(
            table.day
        ).parquet(path)
        partition_names = (
            name
            for name in files.list_names(self.spark, path)
            if name.startswith(f"{table.day}=")
        )
        return {
            name.partition("=")[2]: f"{write_dir}/{name}" for name in partition_names
        }

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_table(self.spark, table.schema)
        base_path = f"{self.root}/{table.name}"
        reader = self.spark.read.schema(table.schema).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{folder}" for folder in folders)).select(
            *table.columns
        )


MergeFn = Callable[[Snapshot, DataFrame], None]


class Store:
    """A set of tables under one root directory, with metadata tracking the input merged into them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, table: Table, days: Days | None = None) -> DataFrame:
        """Read a table as of the latest commit."""
        return Snapshot(self.spark, self.root, self._pointer()["folders"]).read(
            table, days
        )

    def commit(
        self,
        merge_fn: MergeFn,
        df: DataFrame,
        name: str | None = None,
        batch_id: int = 0,
    ) -> None:
        """Merge ``df`` into the tables and commit, unless the named batch was already committed.

        A stream's micro-batches share one ``name`` and are identified by an increasing ``batch_id``.
        """
        manifest = self._pointer()
        if manifest["loads"].get(name, -1) < batch_id:
            self._publish(
                manifest
                | {"loads": manifest["loads"] | ({name: batch_id} if name else {})},
                merge_fn,
                df,
            )

    def commit_loads(
        self, merge_fn: MergeFn, df: DataFrame, column: str, loads: Iterable[Load]
    ) -> None:
        """Merge ``df`` incrementally with one commit per load. ``merge_fn`` must be idempotent.

        Each load tracks its processed files. It reads only files modified at or after its oldest unprocessed file,
        and is skipped if there is none. Late data is never dropped, and a rerun's cost scales with the new input.
        """
        input_mtimes = files.get_input_mtimes(df)
        for load in loads:
            manifest = self._pointer()
            input_logs = manifest["inputs"].get(str(load), [])
            processed = {
                path: mtime
                for name in input_logs
                for path, mtime in self._read(f"_inputs/{name}").items()
            }
            unprocessed = dict(input_mtimes.items() - processed.items())
            if input_mtimes and not unprocessed:
                continue
            incremental_df = df
            if unprocessed and processed:
                modified_at = df.metadataColumn("_metadata")["file_modification_time"]
                incremental_df = df.filter(
                    modified_at >= F.timestamp_micros(F.lit(min(unprocessed.values())))
                )
            input_log = f"{uuid.uuid4().hex}.json"
            files.write_text_atomically(
                self.spark, f"{self.root}/_inputs/{input_log}", json.dumps(unprocessed)
            )
            inputs = manifest["inputs"] | {str(load): [*input_logs, input_log]}
            self._publish(
                manifest | {"inputs": inputs}, merge_fn, load.of(incremental_df, column)
            )

    def _publish(self, manifest: dict, merge_fn: MergeFn, df: DataFrame) -> None:
        snapshot = Snapshot(self.spark, self.root, manifest["folders"])
        with scratch_scope():
            merge_fn(snapshot, df)
        version = manifest["version"] + 1
        manifest_json = json.dumps(
            manifest | {"version": version, "folders": snapshot.folders}
        )
        files.write_text_atomically(
            self.spark, f"{self.root}/_pointers/{version:012d}.json", manifest_json
        )

    def superseded(self) -> list[str]:
        """List unreferenced directories. Don't call during a write, as its uncommitted directories would be listed."""
        unreferenced = []
        for table_name, day_dirs in self._pointer()["folders"].items():
            referenced = {
                folder.partition("/")[0]
                for folders in day_dirs.values()
                for folder in folders
            }
            path = f"{self.root}/{table_name}"
            unreferenced += [
                f"{path}/{name}"
                for name in files.list_names(self.spark, path)
                if name not in referenced
            ]
        return unreferenced

    def _pointer(self) -> dict:
        names = [
            name
            for name in files.list_names(self.spark, f"{self.root}/_pointers")
            if name.endswith(".json")
        ]
        latest_manifest = self._read(f"_pointers/{names[-1]}") if names else {}
        return {
            "version": 0,
            "loads": {},
            "inputs": {},
            "folders": {},
        } | latest_manifest

    def _read(self, relative_path: str) -> dict:
        return json.loads(files.read_text(self.spark, f"{self.root}/{relative_path}"))
