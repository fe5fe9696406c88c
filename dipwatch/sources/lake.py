"""Batch and streaming readers for the input tables."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from dipwatch.sources import files, schemas

QUEUE_TABLES = ("queue_messages", "execution_states", "execution_rows")
CATALOG_PREFIX = "catalog:"

# Approximate micro-batch size limit, so that a stream stopped partway through a backlog loses little progress.
BATCH_BYTES = 256 << 30


@dataclass(frozen=True)
class Lake:
    """A data lake root with one Parquet file or directory per table, named ``<table>.parquet``.

    Table directories may be partitioned, in which case date filters prune partitions. A root of the form
    ``catalog:<database>`` reads the tables of that database from the session's catalog instead.
    ``queue_root`` overrides the root for the queue and execution tables, e.g. to read the scheduler's output.
    """

    spark: SparkSession
    root: str
    queue_root: str | None = None

    def read(self, table: str, schema: str | None = None) -> DataFrame:
        """Read a table with the given schema, defaulting to its declared schema."""
        return self._open(
            self.spark.read, table, schema or schemas.TABLE_SCHEMAS[table]
        )

    def read_as_stored(self, table: str) -> DataFrame:
        """Read a table with its stored schema instead of the declared one."""
        return self._open(self.spark.read, table, None)

    def stream(
        self, table: str, files_per_batch: int | None = None, schema: str | None = None
    ) -> DataFrame:
        """Read a table as a file stream with the given schema, defaulting to its declared schema."""
        # By default Spark ignores files over a week older than the latest file, which would drop late-arriving data.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        rate_limit = (
            {"maxFilesPerTrigger": files_per_batch}
            if files_per_batch
            else {"maxBytesPerTrigger": BATCH_BYTES}
        )
        return self._open(
            reader.options(**rate_limit), table, schema or schemas.TABLE_SCHEMAS[table]
        )

    def _open(
        self, reader: DataFrameReader | DataStreamReader, table: str, schema: str | None
    ) -> DataFrame:
        root = (
            self.queue_root if self.queue_root and table in QUEUE_TABLES else self.root
        )
        if root.startswith(CATALOG_PREFIX):
            df = reader.table(f"{root.removeprefix(CATALOG_PREFIX)}.{table}")
            return schemas.prune_to_schema(df, schema) if schema else df
        path = f"{root}/{table}.parquet"
        if isinstance(reader, DataStreamReader) and files.is_file(self.spark, path):
            # The streaming file source only accepts directories and globs, so use a glob that matches just this file.
            path = f"{root}/{table}[.]parquet"
        return (reader.schema(schema) if schema else reader).parquet(path)

    def pageviews_on(self, *days: date) -> DataFrame:
        """Return the pageviews received on the given days."""
        return self.pageviews.filter(F.col("received_date").isin(*days))

    @property
    def pageviews(self) -> DataFrame:
        """Pageview records, without experiment variants and component IDs."""
        return self.read("pageview")

    @property
    def full_pageviews(self) -> DataFrame:
        """Pageview records with every nested field."""
        return self.read("pageview", schemas.PAGEVIEW_FULL_SCHEMA)

    @property
    def features(self) -> DataFrame:
        """The monitored features and their platforms."""
        return self.read("features")

    @property
    def monitors(self) -> DataFrame:
        """The rule and thresholds of each feature on each platform."""
        return self.read("monitors")

    @property
    def messages(self) -> DataFrame:
        """Queue messages, one row per delivery to the worker."""
        return self.read("queue_messages")

    @property
    def states(self) -> DataFrame:
        """The state log of query executions."""
        return self.read("execution_states")

    @property
    def result_rows(self) -> DataFrame:
        """Stored query result rows, with values as strings."""
        return self.read("execution_rows")

    @property
    def edits(self) -> DataFrame:
        """The change history of each monitor's main threshold."""
        return self.read("threshold_edits")

    @property
    def releases(self) -> DataFrame:
        """The app versions published to the app stores."""
        return self.read("app_releases")

    @property
    def incidents(self) -> DataFrame:
        """Manually recorded outages."""
        return self.read("incidents")
