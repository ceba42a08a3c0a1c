"""Approximate facet jobs: distinct counts, quantiles and frequent values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from facetry.functions.text import tokens
from facetry.jobs.common import read_table
from facetry.operators import approx as ops

QUANTILE_PROBABILITIES = [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99]


def approx_facet_cardinality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct values of every non-array column of the earthquake catalog."""
    df = read_table(spark, tables_dir, "quake_events")
    cols = [f.name for f in df.schema.fields if not isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))]
    return ops.approx_cardinality(df, cols)


def approx_range_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Magnitude quantiles for range-slider marks."""
    df = read_table(spark, tables_dir, "quake_events")
    return ops.approx_quantiles(df, "mag", QUANTILE_PROBABILITIES, accuracy=10000, value_name="mag_q")


def approx_top_facet_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places held by at least 1% of the rows, counts within 0.1% of the rows."""
    df = read_table(spark, tables_dir, "quake_events")
    return ops.frequent_items(df.select("place"), "place", support=0.01, error=0.001)


def approx_frequent_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words making up at least 0.1% of all tokens, counts within 0.01% of the tokens."""
    corpus = read_table(spark, tables_dir, "corpus_lines")
    words = corpus.select(F.explode(tokens(F.col("line"))).alias("word"))
    return ops.frequent_items(words, "word", support=0.001, error=0.0001)
