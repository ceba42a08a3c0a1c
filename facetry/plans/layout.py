"""A dataset laid out so that a range filter on any of several columns reads only part of it.

Rows are dealt into slices of about equal size by the first column, each slice
into slices by the second, and so on; a smallest slice is a part, a folder of its
own. A part thus covers a short range of every column. The bounds of all parts
are stored beside them, and a filter opens only parts whose bounds meet its range.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PART = "part"


def _slice(value: Column, cuts: Column, slices: int, chance: Column) -> Column:
    """The slice of a value, given the values at which slices meet.

    A value so frequent that it fills several slices is dealt over them, nulls over all.
    """
    below, upto = F.size(F.filter(cuts, lambda c: c < value)), F.size(F.filter(cuts, lambda c: c <= value))
    return F.when(value.isNull() | cuts.isNull(), F.pmod(chance, F.lit(slices))).otherwise(below + F.pmod(chance, upto - below + 1)).cast("int")


def assign_parts(df: DataFrame, slices: dict[str, int]) -> DataFrame:
    """``df`` with the number of each row's part; ``slices`` says into how many each column is cut.

    Cuts are quantiles with an error below a thousandth of a slice's rows. Their
    table has a row per slice, so its size is fixed by ``slices``.
    """
    placed = df.withColumn("_chance", F.xxhash64(F.monotonically_increasing_id())).withColumn(PART, F.lit(0))
    for name, n in slices.items():
        value = F.col(f"`{name}`")
        inner = [k / n for k in range(1, n)]
        cuts = placed.groupBy(PART).agg(F.percentile_approx(value, inner, 1000 * n).alias("_cuts"))
        placed = placed.join(F.broadcast(cuts), PART).withColumn(PART, F.col(PART) * n + _slice(value, F.col("_cuts"), n, F.col("_chance"))).drop("_cuts")
        # The next column's slices don't follow the chances of this one's.
        placed = placed.withColumn("_chance", F.xxhash64("_chance"))
    return placed.select(*[F.col(f"`{c}`") for c in df.columns], PART)


class ClusteredDataset:
    """The dataset stored at ``path``: its rows in parts, and the parts' bounds."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    @classmethod
    def create(cls, df: DataFrame, path: str, slices: dict[str, int]) -> ClusteredDataset:
        """Store every row of ``df``, repeats too, cut by the columns in ``slices``."""
        stored = cls(df.sparkSession, path)
        df.limit(0).write.parquet(f"{stored.path}/schema")
        assign_parts(df, slices).hint("rebalance", F.col(PART)).write.partitionBy(PART).parquet(f"{stored.path}/rows")
        sides = [f(f"`{c}`").alias(f"{f.__name__}_{c}") for c in slices for f in (F.min, F.max)]
        stored._rows().groupBy(PART).agg(F.count(F.lit(1)).alias("n_rows"), *sides).coalesce(1).write.parquet(f"{stored.path}/bounds")
        return stored

    def _rows(self) -> DataFrame:
        schema = self.spark.read.parquet(f"{self.path}/schema").schema.add(PART, T.IntegerType())
        return self.spark.read.schema(schema).parquet(f"{self.path}/rows")

    def bounds(self) -> DataFrame:
        """part, n_rows, and min_ and max_ of each column that the parts are cut by."""
        return self.spark.read.parquet(f"{self.path}/bounds")

    def read(self, ranges: dict[str, tuple[Any, Any]] | None = None) -> DataFrame:
        """All rows with their part, or those within inclusive ``ranges`` of columns; other parts aren't opened.

        A column that the parts aren't cut by can have a range too.
        """
        rows, bounds = self._rows(), self.bounds()
        if not ranges:
            return rows
        meets = [(F.col(f"min_{c}") <= F.lit(high)) & (F.col(f"max_{c}") >= F.lit(low)) for c, (low, high) in ranges.items() if f"min_{c}" in bounds.columns]
        if meets:
            # One row per part: their number is fixed by the layout.
            rows = rows.filter(F.col(PART).isin([r.part for r in bounds.filter(reduce(Column.__and__, meets)).select(PART).collect()]))
        return rows.filter(reduce(Column.__and__, [F.col(f"`{c}`").between(F.lit(low), F.lit(high)) for c, (low, high) in ranges.items()]))


def even_slices(columns: list[str], parts: int) -> dict[str, int]:
    """As many slices of each column as give at most ``parts`` parts."""
    return dict.fromkeys(columns, max(1, math.floor(parts ** (1 / len(columns)) + 1e-9)))
