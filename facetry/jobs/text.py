"""Text jobs over the corpus of text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from facetry.jobs.common import read_table
from facetry.operators import text as ops

CORPUS = "corpus_lines"
FREQUENT_THRESHOLD = 5

_TOKENS = r"(SELECT unnest(regexp_extract_all(line, '[^ \r\n]+')) AS word FROM corpus_lines)"

TOKENIZE_SQL = r"""
SELECT line_id, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS position, unnest(t) AS word
FROM (SELECT line_id, regexp_extract_all(line, '[^ \r\n]+') AS t FROM corpus_lines)
"""
WORD_COUNT_SQL = f"SELECT word, count(*) AS n FROM {_TOKENS} GROUP BY word"
FREQUENT_WORDS_SQL = f"SELECT word, count(*) AS n FROM {_TOKENS} GROUP BY word HAVING count(*) >= 5"
WORD_COUNT_BY_SOURCE_SQL = r"""
SELECT source, word, count(*) AS n
FROM (SELECT source, unnest(regexp_extract_all(line, '[^ \r\n]+')) AS word FROM corpus_lines)
GROUP BY source, word
"""
EXPLODE_CHARS_SQL = f"""
SELECT word, CAST(generate_subscripts(c, 1) - 1 AS INTEGER) AS position, unnest(c) AS ch
FROM (SELECT word, regexp_extract_all(word, '(?s).') AS c FROM (SELECT DISTINCT word FROM {_TOKENS}))
"""
CHAR_COUNT_SQL = f"""
SELECT ch, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(word, '(?s).')) AS ch
      FROM (SELECT word FROM {_TOKENS} GROUP BY word HAVING count(*) >= 5))
GROUP BY ch
"""


def _corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CORPUS)


def tokenize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token occurrence of the corpus with its line and position."""
    return ops.tokenize(_corpus(spark, tables_dir), "line", keep=["line_id"])


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every word in the corpus."""
    return ops.word_count(_corpus(spark, tables_dir), "line")


def frequent_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words occurring at least five times."""
    return ops.frequent_words(_corpus(spark, tables_dir), "line", FREQUENT_THRESHOLD)


def word_count_by_source_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word occurrences per text source."""
    return ops.word_count_by_source(_corpus(spark, tables_dir), "line", "source")


def explode_chars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code points of every distinct word, with their positions."""
    return ops.explode_chars(ops.distinct_words(_corpus(spark, tables_dir), "line"))


def char_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Character counts over the distinct words occurring at least five times."""
    return ops.char_count(_corpus(spark, tables_dir), "line", FREQUENT_THRESHOLD)
