"""Exact duplicates of texts in two passes with a Bloom filter.

The first pass notes which text hashes may occur more than once. In the second
pass only the rows with such a hash are shuffled and grouped; all others are
unique and go straight to the result. Only hashes and ids move, never texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetry.llm.seen_filter import SLOTS, mark_repeated, repeated_slots
from facetry.llm.skew import join_spread


def exact_duplicates(df: DataFrame, id_col: str, text_col: str, slots: int = SLOTS) -> DataFrame:
    """One row per input row: ``id_col``, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical; a null text counts as the empty text. The
    row with the largest id stays. Null ids sort below all others, so they stay
    only in groups without any id, where keep_id is null. Of rows equal in id
    and text one stays. Other columns of ``df`` are not looked at. An empty
    table gives an empty result.
    """
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    hashed = df.select(F.xxhash64(text).alias("h"))
    rows = df.select(F.col(f"`{id_col}`").alias("id"), F.xxhash64(text).alias("h"), F.sha2(text, 256).alias("sha"))
    marked = mark_repeated(rows, "h", repeated_slots(hashed, "h", slots), "maybe", slots)

    alone = marked.filter(~F.col("maybe")).select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "sha"
    )

    copies = marked.filter("maybe").groupBy("sha", "id").agg(F.count(F.lit(1)).alias("copies"))
    groups = copies.groupBy("sha").agg(F.max("id").alias("keep_id"), F.sum("copies").alias("group_size"))
    grouped = (
        join_spread(copies, groups, ["sha"], "id")
        .select("*", F.explode(F.expr("sequence(1L, copies)")).alias("copy"))
        .select("id", "keep_id", "group_size", (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"), "sha")
    )
    return alone.unionByName(grouped).select(
        F.col("id").alias(id_col), "keep_id", "group_size", "kept", F.col("sha").alias("text_sha256")
    )
