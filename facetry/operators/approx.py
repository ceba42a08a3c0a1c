"""Approximate facet statistics with stated error bounds.

* Distinct counts use Spark's HyperLogLog sketches (``hll_sketch_agg``).
* Quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``);
  each answer is a value present in the column.
* Frequent items use Misra-Gries summaries: each partition keeps at most
  ``k = ceil(1 / error)`` counters, partitions' counters are summed, and every
  estimate undercounts by at most ``error * N``. Only the bounded summaries
  are shuffled, never the full set of distinct items.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T



def _c(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def approx_cardinality(df: DataFrame, columns: Sequence[str], lg_config_k: int = 14) -> DataFrame:
    """(column_name, distinct_estimate) for each column, in one scan.

    Each value is reduced to a 64-bit hash (null stays null), so only fixed
    width rows move if the input has to be spread over the cores, and each
    hash is tagged with its column; one HyperLogLog sketch per column is kept
    in a grouped aggregate. ``lg_config_k = 14`` gives a relative standard error of about
    0.8%, so an estimate within 5% of the truth is a six-sigma event. Sketch
    buffers are opaque binaries, so the aggregate stays small however many
    columns are profiled.
    """
    hashed = df.select(
        *[
            F.when(_c(c).isNull(), F.lit(None)).otherwise(F.xxhash64(_c(c))).alias(f"h{i}")
            for i, c in enumerate(columns)
        ]
    )
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"h{i}").alias("h")) for i, c in enumerate(columns)]
    )
    found = (
        hashed.select(F.inline(pairs))
        .groupBy("column_name")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("h", lg_config_k)).cast("double").alias("distinct_estimate"))
    )
    # Without rows there are no groups, but each column still has its estimate.
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(found, "column_name", "left").select("column_name", F.coalesce("distinct_estimate", F.lit(0.0)).alias("distinct_estimate"))


def approx_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float], accuracy: int = 10000, value_name: str | None = None
) -> DataFrame:
    """(p, value) for each probability; ranks are within ``N / accuracy``."""
    value_name = value_name or f"{column}_q"
    probs = [float(p) for p in probabilities]
    qs = df.agg(F.percentile_approx(_c(column), probs, accuracy).alias("q"))
    return qs.select(
        F.inline(
            F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("q").alias(value_name))
        )
    ).select(F.col("p"), F.col(value_name).cast("double").alias(value_name))


def _misra_gries(k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            items = batch["item"]
            seen += len(items)
            counts = items.dropna().value_counts()
            counters = counters.add(counts, fill_value=0)
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        out = pd.DataFrame(
            {"item": counters.index.astype(object), "cnt": counters.values.astype("int64"), "is_total": False}
        )
        total = pd.DataFrame({"item": [None], "cnt": [seen], "is_total": [True]})
        yield pd.concat([out, total], ignore_index=True)

    return summarize


def frequent_items(
    items: DataFrame, column: str, support: float, error: float, est_name: str = "est_n"
) -> DataFrame:
    """Items occurring at least ``support * N`` times, with estimates.

    ``N`` is the row count of ``items`` (null items count towards ``N`` but
    are never reported). Every item with true count >= ``support * N``
    appears, no item with true count < ``(support - error) * N`` appears, and
    each estimate is within ``error * N`` below the true count.

    The per-partition summaries are checkpointed to the session's shared
    checkpoint folder, so the total and the estimates come from one pass.
    """
    if not 0 < error < support:
        raise ValueError("need 0 < error < support")
    k = math.ceil(1 / error)
    item_type = items.schema[column].dataType
    schema = T.StructType(
        [
            T.StructField("item", item_type),
            T.StructField("cnt", T.LongType()),
            T.StructField("is_total", T.BooleanType()),
        ]
    )
    summaries = (
        items.select(_c(column).alias("item")).mapInPandas(_misra_gries(k), schema).checkpoint()
    )
    total = summaries.filter("is_total").agg(F.sum("cnt")).collect()[0][0] or 0
    return (
        summaries.filter(~F.col("is_total"))
        .groupBy(F.col("item").alias(column))
        .agg(F.sum("cnt").cast("double").alias(est_name))
        .filter(F.col(est_name) >= F.lit((support - error) * total))
    )
