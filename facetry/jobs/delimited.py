"""Jobs over delivered delimited files (the line table ``feed_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from facetry.jobs.common import read_table
from facetry.session import new_database
from facetry.sources import delimited as dl
from facetry.sources.tables import save_table

LINES = "feed_lines"

# The columns of station reports, by field position.
STATION_COLUMNS = [
    ("station_code", "STRING"), ("net", "STRING"), ("report_day", "DATE"), ("uptime_pct", "DOUBLE"),
    ("online", "BOOLEAN"), ("gain", "DOUBLE"), ("samples", "BIGINT"),
]


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LINES)


def csv_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every earthquake export file read into one table with the export schema."""
    return dl.export_rows(_lines(spark, tables_dir))


def csv_infer_schema_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns and inferred types of every delivered file; nothing is stored."""
    return dl.infer_file_schemas(_lines(spark, tables_dir))


def ingest_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good export rows go to a dataset table, bad lines with a reason to a
    quarantine table; returns the quarantine table."""
    db = new_database(spark, "ingest_quarantine")
    good, bad = dl.export_quarantine(_lines(spark, tables_dir))
    save_table(good, f"`{db}`.quake_feed")
    return save_table(bad, f"`{db}`.quake_feed_quarantine")


def delimited_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed rows of all station reports, none of them ingested."""
    return dl.delimited_rows(_lines(spark, tables_dir), starts_with="station_code", schema=STATION_COLUMNS)
