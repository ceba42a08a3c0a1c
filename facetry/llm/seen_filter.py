"""A Bloom filter of keys that may occur more than once, built with SQL functions.

Every key claims two slots of a fixed number of slots. A key whose slots are
both claimed by at least two rows may be repeated; a key with a slot of its own
is certainly unique. The claimed-twice slots are kept as one bit each in 64-bit
words, so the table that is broadcast has at most ``slots / 64`` rows whatever
the input size. On inputs far larger than the filter more keys are reported as
possibly repeated, which costs work but never changes a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 24
_SEEDS = (17, 71)


def _slot(key: Column, seed: int, slots: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(slots))


def repeated_slots(keys: DataFrame, key: str, slots: int = SLOTS) -> DataFrame:
    """The filter over ``keys``: (word, bits), bits set for slots claimed twice."""
    claims = keys.select(F.explode(F.array(*[_slot(F.col(key), s, slots) for s in _SEEDS])).alias("slot"))
    twice = claims.groupBy("slot").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return twice.groupBy(F.expr("shiftright(slot, 6)").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits")
    )


def mark_repeated(rows: DataFrame, key: str, found: DataFrame, flag: str, slots: int = SLOTS) -> DataFrame:
    """``rows`` with a boolean ``flag``: whether the key may occur twice."""
    hit = F.lit(True)
    for k, seed in enumerate(_SEEDS):
        slot = _slot(F.col(key), seed, slots)
        side = found.select(F.col("word").alias(f"_word{k}"), F.col("bits").alias(f"_bits{k}"))
        rows = rows.withColumn(f"_slot{k}", slot).join(
            F.broadcast(side), F.expr(f"shiftright(_slot{k}, 6) = _word{k}"), "left"
        )
        hit = hit & F.expr(f"coalesce(_bits{k} & shiftleft(1L, cast(_slot{k} & 63 as int)), 0L) != 0")
    extra = [f"_{n}{k}" for n in ("slot", "word", "bits") for k in range(len(_SEEDS))]
    return rows.withColumn(flag, hit).drop(*extra)
