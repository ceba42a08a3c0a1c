"""Managed Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


class TableExistsError(RuntimeError):
    """A write refused because the target table already exists."""


def table_exists(spark: SparkSession, table: str) -> bool:
    """True when the catalog knows ``table``."""
    return spark.catalog.tableExists(table)


def save_table(
    df: DataFrame, table: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as a new managed Parquet table and return a scan of it.

    Refuses, changing nothing, when the table exists. The check and the write
    are not one transaction; Spark's ``errorifexists`` mode repeats the check
    when the write is planned.
    """
    spark = df.sparkSession
    if table_exists(spark, table):
        raise TableExistsError(f"table {table} already exists")
    writer = df.write.format("parquet").mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)
    return spark.table(table)
