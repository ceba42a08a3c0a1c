"""A stored dataset in date partitions, each of which can be replaced on its own.

Every change writes new files and then one small table that lists, for each date,
the folder that now holds it. That list is a version: readers take the newest
complete one, so they see all of a change or nothing, and what a stopped write
left behind is never read. Files of unchanged dates are carried over as they are;
no file is changed or deleted.

One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from facetry.sources.files import list_files, write_complete

_NO_DATE = "__HIVE_DEFAULT_PARTITION__"
_RUN = "_run"


class DatedTable:
    """The dataset at ``path``, partitioned by the date column ``date_col``."""

    def __init__(self, spark: SparkSession, path: str, date_col: str):
        self.spark, self.path, self.date_col = spark, path.rstrip("/"), date_col

    @classmethod
    def create(cls, df: DataFrame, path: str, date_col: str, note: int = 0) -> DatedTable:
        """Store ``df`` as the first version of a new dataset."""
        table = cls(df.sparkSession, path, date_col)
        df.limit(0).write.parquet(f"{table.path}/schema")
        table._commit({}, df, note)
        return table

    @property
    def schema(self) -> T.StructType:
        return self.spark.read.parquet(f"{self.path}/schema").schema

    def versions(self) -> list[str]:
        """All complete versions, oldest first."""
        names = list_files(self.spark, f"{self.path}/versions")
        return [name for name in names if write_complete(self.spark, f"{self.path}/versions/{name}")]

    def folders(self, version: str | None = None) -> dict[dt.date | None, str]:
        """The folder of each date in a version, the newest if none is named."""
        name = version or self.versions()[-1]
        rows = self.spark.read.parquet(f"{self.path}/versions/{name}").filter("folder IS NOT NULL").collect()
        return {r.date: r.folder for r in rows}

    def note(self) -> int:
        """The number that the newest version was stored with."""
        return self.spark.read.parquet(f"{self.path}/versions/{self.versions()[-1]}").first().note

    def read(self, dates: Iterable[dt.date | None] | None = None, version: str | None = None) -> DataFrame:
        """The rows of all dates, or of some; only their files are read."""
        found, schema = self.folders(version), self.schema
        paths = [f"{self.path}/data/{folder}" for date, folder in found.items()] if dates is None else [
            f"{self.path}/data/{found[date]}" for date in set(dates) if date in found
        ]
        if not paths:
            return self.spark.createDataFrame([], schema)
        read_as = T.StructType([*[f for f in schema if f.name != self.date_col], T.StructField(_RUN, T.StringType()), schema[self.date_col]])
        stored = self.spark.read.schema(read_as).option("basePath", f"{self.path}/data").parquet(*paths)
        return stored.select(*[F.col(f"`{name}`") for name in schema.names])

    def replace(self, rows: DataFrame, dates: Iterable[dt.date | None], note: int = 0) -> None:
        """A new version in which ``rows`` are all there is of ``dates``; they hold no other date."""
        dropped = set(dates)
        self._commit({date: folder for date, folder in self.folders().items() if date not in dropped}, rows, note)

    def changed_dates(self, since: str) -> list[dt.date | None]:
        """Dates whose rows were replaced, added or removed after the version ``since``."""
        old, new = self.folders(since), self.folders()
        return [date for date in old.keys() | new.keys() if old.get(date) != new.get(date)]

    def _commit(self, kept: dict[dt.date | None, str], rows: DataFrame, note: int) -> None:
        run = uuid.uuid4().hex
        folder = f"{self.path}/data/{_RUN}={run}"
        # Rebalancing gathers each date's rows but splits a date that is too large for one task.
        rows.hint("rebalance", F.col(self.date_col)).write.partitionBy(self.date_col).parquet(folder)
        prefix = f"{self.date_col}="
        names = [name for name in list_files(self.spark, folder) if name.startswith(prefix)]
        date_of = lambda text: None if text == _NO_DATE else dt.date.fromisoformat(text)
        listed = kept | {date_of(name.removeprefix(prefix)): f"{_RUN}={run}/{name}" for name in names}
        number = int(self.versions()[-1].split("-")[0]) + 1 if self.versions() else 1
        # A version without any date still needs a row for its note.
        entries = [(date, path, note) for date, path in listed.items()] or [(None, None, note)]
        self.spark.createDataFrame(entries, "date date, folder string, note long").coalesce(1).write.parquet(
            f"{self.path}/versions/{number:08d}-{run}"
        )
