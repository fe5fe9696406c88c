"""Date ranges for incremental loads."""

from dataclasses import dataclass
from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType


@dataclass(frozen=True)
class Load:
    """A UTC date range from ``start`` (inclusive) to ``end`` (exclusive). ``None`` means unbounded on that side."""

    start: date | None = None
    end: date | None = None

    @classmethod
    def parse(cls, text: str) -> "Load":
        """Read the form ``2024-02-19..2024-03-04``; either side may be empty."""
        start, end = text.split("..")
        return cls(
            *(date.fromisoformat(bound) if bound else None for bound in (start, end))
        )

    def __str__(self) -> str:
        return f"{self.start or ''}..{self.end or ''}"

    def of(self, df: DataFrame, column: str) -> DataFrame:
        """Filter ``df`` to this range on a date or timestamp column, in a form that allows predicate pushdown."""
        is_date = isinstance(df.schema[column].dataType, DateType)

        def to_column_type(day: date) -> date:
            return day if is_date else datetime.combine(day, time(), timezone.utc)

        if self.start:
            df = df.filter(F.col(column) >= to_column_type(self.start))
        if self.end:
            df = df.filter(F.col(column) < to_column_type(self.end))
        return df


FULL_LOAD = (Load(),)
