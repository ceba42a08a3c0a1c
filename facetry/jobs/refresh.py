"""Jobs that keep the earthquake catalog and its facet menu up to date with new exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetry.jobs.common import read_table
from facetry.plans.menu import StoredMenu
from facetry.plans.refresh import newest_rows, refresh_newest
from facetry.session import new_run_dir
from facetry.sources import delimited as dl
from facetry.sources.dated import DatedTable

# Export columns named otherwise in the catalog.
CATALOG_NAMES = {"id": "event_id", "magType": "mag_type"}
SHARED_COLUMNS = [
    "event_id", "time", "updated", "event_date", "mag", "mag_type", "rms", "depth", "net", "place", "status", "reviewed", "felt",
]

CATALOG_REFRESH_SQL = """
WITH versions AS (
  SELECT event_id, time, updated, event_date, mag, mag_type, rms, depth, net, place, status, reviewed, felt, 'catalog' AS source,
         0 AS side, '' AS file_name, 0 AS line_no
  FROM quake_events
  UNION ALL BY NAME
  SELECT *, 'export' AS source, 1 AS side FROM export_rows WHERE event_id IS NOT NULL AND updated IS NOT NULL)
SELECT event_id, time, updated, event_date, mag, mag_type, rms, depth, net, place, status, reviewed, felt, source FROM versions
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated DESC, side, file_name, line_no) = 1
"""


def exported_events(lines: DataFrame) -> DataFrame:
    """The typed rows of all export files under the catalog's column names, with file_name and line_no."""
    typed = dl.export_lines(lines).select(*dl.typed_fields(F.col("fields"), dl.EXPORT_COLUMNS), "file_name", "line_no")
    return typed.withColumnsRenamed(CATALOG_NAMES).withColumn("source", F.lit("export"))


def store_catalog(events: DataFrame, path: str) -> DatedTable:
    """The earthquake catalog as a stored dataset, each event in its newest version."""
    return DatedTable.create(newest_rows(events, "event_id", "updated").withColumn("source", F.lit("catalog")), path, "event_date")


def fold_in_exports(catalog: DatedTable, lines: DataFrame) -> DataFrame:
    """Refresh the catalog with all export files in ``lines``; returns the rows that name no event or version."""
    return refresh_newest(catalog, exported_events(lines), "event_id", "updated", ["file_name", "line_no"])


def catalog_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored earthquake catalog after newly landed exports were folded in."""
    folder = new_run_dir(spark, "catalog_refresh")
    catalog = store_catalog(read_table(spark, tables_dir, "quake_events"), f"{folder}/quake_events")
    fold_in_exports(catalog, read_table(spark, tables_dir, "feed_lines")).write.parquet(f"{folder}/set_aside")
    return catalog.read().select(*SHARED_COLUMNS, "source")


def facet_menu_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog's stored facet menu, counted once and then kept right while exports change the catalog."""
    folder = new_run_dir(spark, "facet_menu_refresh")
    catalog = store_catalog(read_table(spark, tables_dir, "quake_events"), f"{folder}/quake_events")
    menu = StoredMenu(catalog, f"{folder}/menu", SHARED_COLUMNS)
    menu.refresh()
    fold_in_exports(catalog, read_table(spark, tables_dir, "feed_lines")).write.parquet(f"{folder}/set_aside")
    menu.refresh()
    return menu.read()
