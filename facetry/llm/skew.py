"""Joins with a lookup table whose keys may each match a large part of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetry.operators.joins import join_lookup

SPREAD = 16
# A key with as many rows is hot.
HOT_ROWS = 2000


def join_spread(rows: DataFrame, lookup: DataFrame, on: list[str], by: str, how: str = "inner", spread: int = SPREAD) -> DataFrame:
    """``rows`` joined with ``lookup``, each key's rows dealt over ``spread`` join keys.

    ``lookup`` holds one row per key and is repeated ``spread`` times; the column
    ``by`` decides where a row goes. Adaptive execution splits hot keys by itself
    only where both sides come straight from a shuffle, which an aggregate doesn't.
    """
    dealt = rows.withColumn("_part", F.pmod(F.hash(by), F.lit(spread)))
    copies = lookup.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    return dealt.join(copies, [*on, "_part"], how).drop("_part")


def join_spread_hot(rows: DataFrame, keys: DataFrame, lookup: DataFrame, on: str, by: str, spread: int = SPREAD) -> DataFrame:
    """``join_spread`` for a lookup with long rows: only hot keys' rows are repeated.

    ``keys`` holds the column ``on`` of ``rows``, and is counted to find the hot ones.
    """
    hot = keys.groupBy(on).agg(F.count(F.lit(1)).alias("_hot")).filter(F.col("_hot") >= HOT_ROWS)
    part = F.when(F.col("_hot").isNull(), 0).otherwise(F.pmod(F.hash(by), F.lit(spread)))
    parts = F.when(F.col("_hot").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.lit(spread - 1)))
    dealt = join_lookup(rows, hot, on, F.lit(32), "left").withColumn("_part", part).drop("_hot")
    copies = join_lookup(lookup, hot, on, F.lit(32), "left").withColumn("_part", F.explode(parts)).drop("_hot")
    return dealt.join(copies, [on, "_part"]).drop("_part")
