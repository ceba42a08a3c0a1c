"""Sampled schema inference over delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetry.jobs.common import read_table
from facetry.sources import delimited as dl

SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 17


def sampled_infer_file_schemas(lines: DataFrame, fraction: float, seed: int = SAMPLE_SEED) -> DataFrame:
    """Like ``infer_file_schemas`` but types come from a Bernoulli sample of
    each file's lines (headers always read), cutting parse work by the
    sampling fraction. A column whose sampled values are all empty is STRING."""
    sampled = lines.filter((F.col("line_no") == 1) | (F.rand(seed) < F.lit(fraction)))
    heads = dl.source_headers(lines, dl.detected_sources(lines))
    return dl.infer_types(dl.data_fields(sampled, heads), heads).withColumnRenamed("source_id", "file_name")


def sampled_schema_inference_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column types of every delivered file inferred from a 10% line sample."""
    return sampled_infer_file_schemas(read_table(spark, tables_dir, "feed_lines"), SAMPLE_FRACTION)
