"""Mixing the sources of a corpus to target weights.

Sizes are counted in words and summed per source. Each source gets a target and
so a repetition rate; every document is then taken floor(rate) times, plus once
more with a probability equal to the fraction, decided by a hash of the
document. The decision needs no state, so reruns and retried tasks agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facetry.operators.joins import join_lookup
from facetry.session import shared_dir

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Targets per source from (source, size) rows: source, source_size, target, rate.

    Sources in code-point order (null last) take the weights in turn. Targets
    share the total size by weight, but none exceeds ``max_repeats`` times its
    source; what a capped source can't use goes to the others by weight. That
    fixed point is found in one sweep over the sources in the order in which
    they reach their cap.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    capped = (
        totals.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("weights", F.sum("weight").over(everything))
    )
    order = [F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()]
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    level = (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.col("weights") - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    levelled = capped.withColumn("level", level).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    # From the first source that stays below its cap on, all share its level.
    first_below = F.min(F.when(F.col("level") * F.col("weight") < F.col("cap"), F.struct("rank", "level")))
    shared = first_below.over(Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow))["level"]
    target = F.coalesce(F.least(shared * F.col("weight"), F.col("cap")), F.col("cap"))
    return levelled.select("source", "source_size", target.alias("target")).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    )


def _copies(key: Column, rate: Column, seed: int) -> Column:
    coin = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return (F.floor(rate) + F.when(coin < rate - F.floor(rate), 1).otherwise(0)).cast("int")


def mix_plan(
    df: DataFrame, id_col: str, text_col: str, source_col: str,
    weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 7,
) -> DataFrame:
    """Every row of ``df`` packed as ``row``, with size, source_size, target and copies.

    A null text has size 0, a null source is a source of its own, and a row
    with a null id is decided by the hash of null, like its equals: rows equal
    in id get the same number of copies. The input's own columns stay inside
    ``row``, so their names can't clash. An empty table gives an empty result.
    """
    shared_dir(df.sparkSession)
    sized = df.select(
        F.struct("*").alias("row"),
        F.col(f"`{id_col}`").alias("id"),
        F.col(f"`{source_col}`").cast("string").alias("source"),
        word_count(F.col(f"`{text_col}`")).alias("size"),
    )
    targets = source_targets(sized.select("source", "size"), weights, max_repeats).checkpoint()
    keyed = targets.select(
        F.struct(F.col("source").isNull().alias("none"), F.coalesce("source", F.lit("")).alias("name")).alias("key"),
        "source_size", "target", "rate",
    )
    sized = sized.withColumn(
        "key", F.struct(F.col("source").isNull().alias("none"), F.coalesce("source", F.lit("")).alias("name"))
    )
    joined = join_lookup(sized, keyed, "key", F.octet_length("key.name") + 64)
    return joined.select("row", "size", "source_size", "target", _copies(F.col("id"), F.col("rate"), seed).alias("copies"))


def mix_sources(df: DataFrame, id_col: str, text_col: str, source_col: str, **options) -> DataFrame:
    """The mixed corpus: each row of ``df`` as often as its source's rate asks."""
    plan = mix_plan(df, id_col, text_col, source_col, **options).filter("copies > 0")
    return plan.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
