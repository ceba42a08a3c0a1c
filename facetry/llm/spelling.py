"""Spelling variants of words, found by sorting rotations of the words.

A space marks each word's end, and a rotation begins anywhere in the marked
word. Rotated so that an edited letter comes last, a word and its variant are
equal up to that letter: they lie in one prefix range. Each rotation is
therefore filed under its letters but the last (for a word whose last letter
may be replaced or left out) and once in full (for a word that lacks a letter
there). Words are distinct, so a range holds no more words than the alphabet
has letters, and one, that lacks the letter. A scan of the sorted ranges tells each word how
many others it meets and which of them is most frequent.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from facetry.session import new_run_dir

LETTERS = r"A-Za-zÀ-ÿ"
# Longer words are filed under hashes: their rotations would take the square of their length.
_SPELLED_OUT = 64
_PRIME, _BASE = (1 << 127) - 1, 0x9E3779B97F4A7C15F39CC0605CEDC835


def word_runs(df: DataFrame, id_col: str, text_col: str, min_length: int = 7, letters: str = LETTERS) -> DataFrame:
    """(id, word): every run of at least ``min_length`` letters in each text, A-Z as a-z.

    A null text has none. Runs end where no letter follows; shorter ones are left out.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = F.regexp_extract_all(F.col(f"`{text_col}`").cast("string"), F.lit(f"[{letters}]{{{int(min_length)},}}"), F.lit(0))
    found = df.select(F.col(f"`{id_col}`").alias("id"), F.explode(runs).alias("word"))
    return found.select("id", F.translate("word", upper, upper.lower()).alias("word"))


def _file_long(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What ``_filed`` gives, for long words: hashes of what follows and precedes a place."""
    for batch in batches:
        for number, word, n in zip(batch["id"], batch["word"], batch["n"]):
            before, after = [0], [0]
            for letter in word:
                before.append((before[-1] * _BASE + ord(letter) + 1) % _PRIME)
            for letter in reversed(word):
                after.append((after[-1] * _BASE + ord(letter) + 1) % _PRIME)
            size = len(word)
            for lo in range(0, size + 1, 10_000):
                places = range(lo, min(lo + 10_000, size + 1))
                full = [(f"{after[size - i]:x} {before[i]:x}", True, False) for i in places]
                cut = [(f"{after[size - i - 1]:x} {before[i]:x}", False, i == 0 or word[i] != word[i - 1]) for i in places if i < size > _SPELLED_OUT]
                yield pd.DataFrame(full + cut, columns=["key", "whole", "first"]).assign(id=number, n=n)


def _filed(words: DataFrame) -> DataFrame:
    """(id, n, key, whole, first) for each range that a word is in.

    whole: the word lacks the edited letter. first: the letter isn't the same as
    the one before it, since leaving out either of two equal letters in a row gives one word.
    """
    size = F.length("word")
    short = words.filter(size <= _SPELLED_OUT).select("id", "word", "n", F.explode(F.sequence(F.lit(0), size)).alias("i"))
    before = "substring(word, 1, i)"
    full = short.filter(size < _SPELLED_OUT).select(
        "id", "n", F.expr(f"concat(substring(word, i + 1), ' ', {before})").alias("key"), F.lit(True).alias("whole"), F.lit(False).alias("first")
    )
    cut = short.filter(F.col("i") < size).select(
        "id", "n", F.expr(f"concat(substring(word, i + 2), ' ', {before})").alias("key"), F.lit(False).alias("whole"),
        F.expr("i = 0 OR substring(word, i + 1, 1) != substring(word, i, 1)").alias("first"),
    )
    # A word of just this length meets longer ones here and all others above.
    long = words.filter(size >= _SPELLED_OUT).mapInPandas(_file_long, "id long, n long, key string, whole boolean, first boolean")
    return full.unionByName(cut).unionByName(long)


def near_words(words: DataFrame) -> DataFrame:
    """(id, n_near, near, near_n) of distinct ``words`` (id, word, n) that have a word near them.

    Words are near that differ by one letter replaced, left out or put in.
    n_near counts them; ``near`` is the id of the most frequent, or of several the smallest.
    """
    by_use = Window.partitionBy("key").orderBy(F.desc("n"), "id").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    entry = F.struct((-F.col("n")).alias("n"), F.col("id"))
    scanned = _filed(words).select(
        "*", F.count(F.lit(1)).over(by_use).alias("in_range"),
        F.count(F.when(F.col("whole"), 1)).over(by_use).alias("wholes"), F.count(F.when(F.col("first"), 1)).over(by_use).alias("firsts"),
        F.first(entry).over(by_use).alias("best"), F.nth_value(entry, 2).over(by_use).alias("second"),
    ).filter("in_range > 1")
    others = F.when(F.col("whole"), F.col("firsts")).otherwise(
        F.col("in_range") - F.col("wholes") - 1 + F.when(F.col("first"), F.col("wholes")).otherwise(0)
    )
    best = F.when(F.col("best.id") == F.col("id"), F.col("second")).otherwise(F.col("best"))
    met = scanned.select("id", others.alias("others"), best.alias("best")).groupBy("id").agg(F.sum("others").alias("n_near"), F.min("best").alias("best"))
    return met.select("id", "n_near", F.col("best.id").alias("near"), (-F.col("best.n")).alias("near_n"))


def spelling_variants(words: DataFrame, word_col: str, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """One row per distinct word: word, form, root, n, n_near, form_n.

    ``words`` holds one row per occurrence. Words with fewer than ``min_length``
    letters or ``min_count`` occurrences, null ones and such with a space in them
    are left out. ``form`` is the most frequent near word, or of several the first in the
    order of code points, if it occurs at least ``ratio`` (2 or more) times as often, else
    null; ``root`` is where following forms ends, the word itself if it has none. Other columns
    are ignored, an empty table gives an empty result. The vocabulary is kept in the shared folder.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2")
    spark, folder = words.sparkSession, new_run_dir(words.sparkSession, "spelling")
    word = F.col(f"`{word_col}`").cast("string")
    counted = words.select(word.alias("word")).filter((F.length("word") >= max(min_length, 1)) & ~F.contains("word", F.lit(" "))).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")
    ).filter(F.col("n") >= min_count)
    # Ids ascend in the order of words, so that they break ties.
    counted.repartitionByRange("word").sortWithinPartitions("word").withColumn("id", F.monotonically_increasing_id()).write.parquet(f"{folder}/words")
    known = spark.read.parquet(f"{folder}/words")

    is_form = F.col("near_n") >= ratio * F.col("n")
    known.join(near_words(known), "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n"),
    ).write.parquet(f"{folder}/forms")
    variants = spark.read.parquet(f"{folder}/forms")

    # Each form is ``ratio`` times as frequent, which bounds the steps to a root; every turn doubles those taken.
    most = known.agg(F.max("n")).first()[0] or 1
    roots = variants.filter("form IS NOT NULL").select("id", F.col("form").alias("root"))
    for turn in range(math.ceil(math.log2(max(1.0, math.log(most, ratio))))):
        onward = roots.select(F.col("id").alias("root"), F.col("root").alias("next"))
        roots.join(onward, "root", "left").select("id", F.coalesce("next", "root").alias("root")).write.parquet(f"{folder}/roots-{turn}")
        roots = spark.read.parquet(f"{folder}/roots-{turn}")
    named = lambda kind: known.select(F.col("id").alias(kind), F.col("word").alias(f"{kind}_word"))
    linked = variants.filter("form IS NOT NULL").join(roots, "id").join(named("form"), "form").join(named("root"), "root").select(
        "word", F.col("form_word").alias("form"), F.col("root_word").alias("root"), "n", "n_near", "form_n"
    )
    alone = variants.filter("form IS NULL").select("word", F.lit(None).cast("string").alias("form"), F.col("word").alias("root"), "n", "n_near", "form_n")
    return alone.unionByName(linked)
