"""Plain text files, one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line: ``value``, the line without its line end.

    Lines end at a line feed; a carriage return just before it belongs to
    the line end, while one inside a line is kept. Empty lines are empty
    strings. Files are split and read in parallel like any text input.
    """
    return spark.read.option("lineSep", "\n").text(path).select(
        F.regexp_replace(F.col("value"), r"\r\z", "").alias("value")
    )
