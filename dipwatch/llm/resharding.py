"""Reshard a corpus to a new shard count or size while minimizing the bytes moved.

A shard is a list of Parquet files. A minimum-cost flow over the shard sizes determines how many bytes move from
each old shard to each new one, and each transfer is a contiguous block of rows. Only files with outgoing rows are
rewritten, without a shuffle; the new layout references all other files in place. Input files are never modified
and the manifest is written last, so a failed run leaves existing data intact.
"""

import json
import re
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate, groupby, pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dipwatch.llm.flows import min_cost_flow
from dipwatch.operators.skew import skew_aware_join
from dipwatch.sources import files
from dipwatch.sources.literals import create_literal_table
from dipwatch.sources.scratch import materialize, scratch_scope

ROW_OVERHEAD = 8
MANIFEST = "layout.json"

# Byte offsets use a two-level prefix sum (within runs of this many rows, then across runs),
# so no task has to hold an entire shard.
RUN_ROWS = 10_000


class ShardFile(NamedTuple):
    """Manifest entry for one Parquet file: its shard ID, path and row count."""

    shard: int
    path: str
    rows: int


@dataclass
class Transfer:
    """A byte range ``[low, high)`` of the ``old`` shard that is assigned to the ``new`` shard."""

    old: int
    new: int
    low: int
    high: int


def row_size(text: Column) -> Column:
    """Return a document's size in bytes: its UTF-8 text length (0 if null) plus a fixed overhead for its ID."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_OVERHEAD


@dataclass(frozen=True)
class Layout:
    """Manifest of the files that make up each shard, in row order."""

    schema: StructType
    files: tuple[ShardFile, ...]

    @classmethod
    def of_files(cls, df: DataFrame) -> "Layout":
        """Build a layout with one shard per non-empty Parquet file of the DataFrame, ordered by path."""
        row_counts = sorted(_count_rows_by_file(df).items())
        if row_counts and any(f"/{name}=" in row_counts[0][0] for name in df.columns):
            raise ValueError(
                "A column that only folder names hold would be lost; write it into the files first"
            )
        return cls(
            df.schema,
            tuple(ShardFile(shard, *entry) for shard, entry in enumerate(row_counts)),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Layout":
        """Load the layout from the manifest in a ``reshard`` output folder."""
        manifest = json.loads(files.read_text(spark, f"{folder}/{MANIFEST}"))
        return cls(
            StructType.fromJson(manifest["schema"]),
            tuple(ShardFile(*entry) for entry in manifest["files"]),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the layout manifest atomically."""
        text = json.dumps({"schema": self.schema.jsonValue(), "files": self.files})
        files.write_text_atomically(spark, f"{folder}/{MANIFEST}", text)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read each document as a ``row`` struct with its ``shard`` and ``slot`` (contiguous 0-based index per shard)."""
        entries = []
        for shard, group in groupby(
            sorted(self.files, key=lambda file: file.shard), lambda file: file.shard
        ):
            shard_files = list(group)
            for file, first_slot in zip(
                shard_files, accumulate((file.rows for file in shard_files), initial=0)
            ):
                entries.append(
                    {"path": file.path, "shard": shard, "first_slot": first_slot}
                )
        offsets_df = _with_file_key(
            create_literal_table(
                spark, entries, "path string, shard int, first_slot long"
            )
        )
        joined_df = skew_aware_join(
            self.scan(spark, [file.path for file in self.files]), offsets_df, "file"
        )
        return joined_df.select(
            "shard", (F.col("first_slot") + F.col("row_no")).alias("slot"), "row"
        )

    def scan(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        """Read the given files as ``row`` structs, each with its ``file`` key and its ``row_no`` within that file."""
        reader = spark.read.schema(self.schema).option("recursiveFileLookup", True)
        df = reader.parquet(*map(files.literal_path, paths))
        metadata = df.metadataColumn("_metadata")
        position_cols = metadata["file_path"].alias("path"), metadata[
            "row_index"
        ].alias("row_no")
        return _with_file_key(df.select(*position_cols, F.struct("*").alias("row")))


def _with_file_key(rows: DataFrame) -> DataFrame:
    """Replace ``path`` with the hashed join key ``file`` to keep lookup tables with many files small."""
    return rows.withColumn("file", F.xxhash64("path")).drop("path")


def _count_rows_by_file(df: DataFrame) -> dict[str, int]:
    return dict(
        df.groupBy(df.metadataColumn("_metadata")["file_path"]).count().collect()
    )


def moved_bytes(old: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Return the per-byte transfer cost: 0 within the same shard, 1 otherwise."""
    return (old != new).astype(np.int64)


def plan_blocks(
    spark: SparkSession,
    layout: Layout,
    capacities: int | Sequence[int],
    price: Callable = moved_bytes,
) -> DataFrame:
    """Split the files into blocks of rows and assign each block to a target shard.

    The result has the columns ``path``, ``first_row``, ``last_row``, ``bytes``, and the ``old`` and ``new`` shard IDs.
    ``capacities`` is either the byte capacity of each new shard or a number of equally sized shards. Blocks contain
    whole rows, so a shard can deviate from its planned size by about one document.
    """
    file_index = (
        {"path": file.path, "file_no": file_no, "old": file.shard}
        for file_no, file in enumerate(layout.files)
    )
    file_index = create_literal_table(
        spark, file_index, "path string, file_no int, old int"
    )
    source_df = layout.scan(spark, [file.path for file in layout.files])
    sizes_df = source_df.select(
        "file", "row_no", row_size(F.col("row.text")).alias("size")
    )
    with scratch_scope():
        rows = skew_aware_join(sizes_df, _with_file_key(file_index), "file").withColumn(
            "run", F.floor(F.col("row_no") / RUN_ROWS)
        )
        rows = materialize(rows.drop("file"), "row-sizes")
        runs = materialize(
            rows.groupBy("old", "file_no", "run").agg(F.sum("size").alias("size")),
            "run-sizes",
        )
        transfers = _plan_transfers(
            dict(runs.groupBy("old").sum("size").collect()), capacities, price
        )

        run_start = F.sum("size").over(
            Window.partitionBy("old").orderBy("file_no", "run")
        ) - F.col("size")
        rows = rows.join(
            runs.select("file_no", "run", run_start.alias("run_start")),
            ["file_no", "run"],
        )
        end = F.col("run_start") + F.sum("size").over(
            Window.partitionBy("file_no", "run").orderBy("row_no")
        )
        rows = materialize(
            rows.withColumns({"start": end - F.col("size"), "end": end}), "row-offsets"
        )

        def join_transfers(ranges: list[Transfer], condition: str) -> DataFrame:
            transfers_df = create_literal_table(
                spark, map(asdict, ranges), "old int, new int, low long, high long"
            )
            return skew_aware_join(rows, transfers_df, "old").filter(condition)

        boundary_rows = (
            join_transfers(transfers, "start < high AND high < end")
            .select("old", "start", "end")
            .distinct()
        )
        _assign_boundary_rows(transfers, sorted(boundary_rows.collect()))
        assigned_rows = join_transfers(transfers, "low <= start AND start < high")
        blocks = assigned_rows.groupBy("file_no", "new").agg(
            F.min("row_no").alias("first_row"),
            F.max("row_no").alias("last_row"),
            F.sum("size").alias("bytes"),
        )
        return materialize(
            blocks.join(file_index, "file_no").drop("file_no"), "blocks", outlast=True
        )


def _plan_transfers(
    shard_sizes: dict[int, int], capacities: int | Sequence[int], price: Callable
) -> list[Transfer]:
    """Compute the minimum-cost transfers, ordered by source shard.

    The range that a shard retains comes first, so entire files can remain in place.
    """
    if isinstance(capacities, int):
        capacities = [
            (sum(shard_sizes.values()) + shard) // capacities
            for shard in range(capacities)
        ]
    shards = np.array(sorted(shard_sizes), np.int64)
    supplies = np.array([shard_sizes[shard] for shard in shards], np.int64)
    flow = min_cost_flow(
        supplies,
        np.array(capacities, np.int64),
        price(shards[:, None], np.arange(len(capacities))),
    )
    transfers = []
    for old, byte_counts in zip(shards.tolist(), flow):
        high = 0
        for new in sorted(
            np.flatnonzero(byte_counts).tolist(), key=lambda new: new != old
        ):
            low, high = high, high + int(byte_counts[new])
            transfers.append(Transfer(old, new, low, high))
    return transfers


def _assign_boundary_rows(
    transfers: list[Transfer], boundary_rows: list[tuple[int, int, int]]
) -> None:
    """Assign each row that spans multiple transfers to the most underfilled of their target shards.

    This keeps rounding errors from accumulating. The transfer boundaries are updated in place.
    """
    transfers_by_shard = {
        old: list(group)
        for old, group in groupby(transfers, lambda transfer: transfer.old)
    }
    excess_bytes = Counter()
    for old, start, end in boundary_rows:
        overlapping = [
            transfer
            for transfer in transfers_by_shard[old]
            if transfer.low < end and start < transfer.high
        ]
        for transfer in overlapping:
            excess_bytes[transfer.new] -= min(transfer.high, end) - max(
                transfer.low, start
            )
        target_index = min(
            range(len(overlapping)),
            key=lambda index: excess_bytes[overlapping[index].new],
        )
        excess_bytes[overlapping[target_index].new] += end - start
        for index, (before, after) in enumerate(pairwise(overlapping)):
            before.high = after.low = start if index < target_index else end


def reshard(
    spark: SparkSession,
    layout: Layout,
    capacities: int | Sequence[int],
    output: str,
    price: Callable = moved_bytes,
) -> Layout:
    """Rewrite the files affected by ``plan_blocks`` into the new folder ``output`` and return the new layout.

    ``price(old, new)`` returns the per-byte cost for arrays of shard IDs, e.g. a higher cost across regions. Rows are
    identified by their position in a file, so null or duplicate IDs, duplicate texts and source skew need no special
    handling. All columns are preserved regardless of their names. Documents are never split, whatever their size.
    Empty input produces an empty layout.
    """
    with scratch_scope():
        blocks = plan_blocks(spark, layout, capacities, price)
        affected_paths = {
            path
            for (path,) in blocks.filter(F.col("old") != F.col("new"))
            .select("path")
            .distinct()
            .collect()
        }
        rewrite_df = skew_aware_join(
            layout.scan(spark, sorted(affected_paths)), _with_file_key(blocks), "file"
        )
        rewrite_df = rewrite_df.filter(
            F.col("row_no").between(F.col("first_row"), F.col("last_row"))
        )
        partition_col = "shard"
        while partition_col in map(str.lower, layout.schema.names):
            partition_col += "_"
        rewrite_df.select(F.col("new").alias(partition_col), "row.*").write.partitionBy(
            partition_col
        ).parquet(f"{output}/files")

    output_df = (
        spark.read.schema(layout.schema)
        .option("recursiveFileLookup", True)
        .parquet(f"{output}/files")
    )
    shard_pattern = re.compile(r"=(\d+)/[^/]+$")
    new_files = sorted(
        ShardFile(int(shard_pattern.search(path)[1]), path, rows)
        for path, rows in _count_rows_by_file(output_df).items()
    )
    new_layout = Layout(
        layout.schema,
        (
            *(file for file in layout.files if file.path not in affected_paths),
            *new_files,
        ),
    )
    new_layout.save(spark, output)
    return new_layout
