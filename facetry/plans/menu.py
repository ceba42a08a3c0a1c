"""A dataset's facet menu, stored as one summary per date and kept up to date.

A summary holds the counts of all values of the list columns and the bounds of
the range columns among one date's rows. Summaries add up, so the menu of the
whole dataset is an aggregate over them, and after a change only the dates with
new files are counted again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetry.functions.types import family_of
from facetry.operators.facets import list_facet_columns, range_facet_columns, value_text
from facetry.sources.dated import DatedTable

_BOUNDS = {"min_num": "double", "max_num": "double", "min_ts": "timestamp", "max_ts": "timestamp", "min_date": "date", "max_date": "date"}
_SUFFIX = {"numeric": "num", "timestamp": "ts", "date": "date"}
_DATE = "summary_date"


def _merged(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Counts summed and bounds widened over rows of summaries."""
    bounds = [(F.min if name.startswith("min") else F.max)(name).alias(name) for name in _BOUNDS]
    return rows.groupBy(*keys).agg(F.sum("n").alias("n"), *bounds)


def summarize(df: DataFrame, date_col: str, columns: Sequence[str]) -> DataFrame:
    """(summary_date, column_name, value, n, bounds) of every date's rows.

    List columns have a row for each value, null included, with its count;
    range columns one row with the count of non-null values and their bounds.
    """
    schema = df.select(*columns).schema
    null = {name: F.lit(None).cast(kind) for name, kind in _BOUNDS.items()}
    cells = [
        F.struct(F.lit(c).alias("column_name"), value_text(F.col(c), schema[c].dataType).alias("value"))
        for c in list_facet_columns(schema)
    ]
    date = F.col(date_col).alias(_DATE)
    listed = df.select(date, F.inline(F.array(*cells))).groupBy(_DATE, "column_name", "value").agg(F.count(F.lit(1)).alias("n")) if cells else None
    ranges = range_facet_columns(schema)
    if not ranges:
        return listed.withColumns(null)
    wide = df.groupBy(date).agg(*[f(c).alias(f"{f.__name__}_{c}") for c, _ in ranges for f in (F.count, F.min, F.max)])
    rows = []
    for c, family in ranges:
        kept = {f"{side}_{_SUFFIX[family]}": F.col(f"{side}_{c}") for side in ("min", "max")}
        bounds = {name: kept.get(name, null[name]).cast(kind).alias(name) for name, kind in _BOUNDS.items()}
        rows.append(F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("string").alias("value"), F.col(f"count_{c}").alias("n"), *bounds.values()))
    ranged = wide.select(_DATE, F.inline(F.array(*rows)))
    return ranged if listed is None else listed.withColumns(null).unionByName(ranged)


class StoredMenu:
    """The menu at ``path`` of some columns of ``dataset``."""

    def __init__(self, dataset: DatedTable, path: str, columns: Sequence[str]):
        self.dataset, self.columns = dataset, list(columns)
        self.summaries = DatedTable(dataset.spark, path, _DATE)

    def refresh(self) -> list:
        """Bring the menu up to the dataset's newest version; returns the dates counted again."""
        versions = self.dataset.versions()
        number = len(versions)
        count = lambda dates: summarize(self.dataset.read(dates), self.dataset.date_col, self.columns)
        if not self.summaries.versions():
            DatedTable.create(count(None), self.summaries.path, _DATE, number)
            return list(self.dataset.folders())
        changed = self.dataset.changed_dates(versions[self.summaries.note() - 1])
        if changed:
            self.summaries.replace(count(changed), changed, number)
        return changed

    def read(self) -> DataFrame:
        """(column_name, value, n, min_num, max_num, min_ts, max_ts, min_date, max_date) over all dates.

        A range column without any value still has its row, with n 0.
        """
        schema = self.dataset.schema
        ranged = [(c, None, 0) for c in self.columns if family_of(schema[c].dataType) in _SUFFIX]
        empty = self.dataset.spark.createDataFrame(ranged, "column_name string, value string, n long")
        return _merged(self.summaries.read().drop(_DATE).unionByName(empty, allowMissingColumns=True), ["column_name", "value"])
