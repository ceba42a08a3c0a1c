"""Word and character counts over a text corpus.

Tokens come from one regular expression evaluated in the JVM and are counted
with two-phase aggregates, so a word used on every line is combined map-side
before any shuffle. Character counts are taken over the distinct frequent
words, each word counted once, not weighted by how often it occurs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetry.functions.text import code_points, tokens


def _c(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def tokenize(df: DataFrame, text_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per token occurrence: the ``keep`` columns, position (0-based
    among the line's tokens) and word."""
    return df.select(
        *[_c(k) for k in keep],
        F.posexplode(tokens(_c(text_col))).alias("position", "word"),
    )


def word_count(df: DataFrame, text_col: str) -> DataFrame:
    """Occurrences of each distinct word: (word, n)."""
    return (
        df.select(F.explode(tokens(_c(text_col))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def word_count_by_source(df: DataFrame, text_col: str, source_col: str) -> DataFrame:
    """Occurrences of each word within each source: (source, word, n)."""
    return (
        df.select(_c(source_col).alias(source_col), F.explode(tokens(_c(text_col))).alias("word"))
        .groupBy(source_col, "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def frequent_words(df: DataFrame, text_col: str, threshold: int) -> DataFrame:
    """Words occurring at least ``threshold`` times: (word, n)."""
    return word_count(df, text_col).filter(F.col("n") >= F.lit(threshold))


def explode_chars(words: DataFrame, word_col: str = "word") -> DataFrame:
    """One row per code point of each word: (word, position, ch)."""
    return words.select(
        _c(word_col).alias("word"),
        F.posexplode(code_points(_c(word_col))).alias("position", "ch"),
    )


def distinct_words(df: DataFrame, text_col: str) -> DataFrame:
    """The distinct tokens of a corpus: (word)."""
    return df.select(F.explode(tokens(_c(text_col))).alias("word")).distinct()


def char_count_of_words(words: DataFrame, word_col: str = "word") -> DataFrame:
    """Code-point counts over a set of distinct words: (ch, n)."""
    return (
        words.select(F.explode(code_points(_c(word_col))).alias("ch"))
        .groupBy("ch")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def char_count(df: DataFrame, text_col: str, threshold: int) -> DataFrame:
    """Characters of the distinct words occurring at least ``threshold``
    times, each word counted once: (ch, n)."""
    return char_count_of_words(frequent_words(df, text_col, threshold))
