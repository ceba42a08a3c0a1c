"""Datasets that are each delivered as many delimited files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetry.plans.catalog import Catalog
from facetry.plans.ingest import StagedFields
from facetry.sources import delimited as dl
from facetry.sources.files import path_exists, touch


def ingest_deliveries(spark: SparkSession, catalog: Catalog, lines: DataFrame, deliveries: DataFrame, work_dir: str) -> list[str]:
    """Ingest each delivery's files as one typed, catalogued and registered dataset; returns the datasets' names.

    ``deliveries`` says which dataset a file belongs to, (file_name, dataset);
    ``lines`` holds the files' lines. Each file is split at its own delimiter.
    The header of the first file by name gives the columns, which other files
    fill by position, and a column's type is one that its values in all files
    parse as. A dataset whose files have no lines is not made. Called again with
    the same ``work_dir``, a stopped ingest goes on where it was.
    """
    staged = StagedFields(spark, f"{work_dir}/staged")
    if not staged.complete:
        sources = dl.detected_sources(lines).drop("source_id").join(deliveries.select("file_name", F.col("dataset").alias("source_id")), "file_name")
        staged.stage(lines, dl.shared_headers(dl.source_headers(lines, sources)))
    columns = staged.columns()
    for dataset, own in columns.items():
        marker = f"{work_dir}/done/{dataset}"
        if not path_exists(spark, marker):
            staged.write_dataset(catalog, dataset, dataset, own)
            touch(spark, marker)
    if columns:
        catalog.classify_many({dataset: catalog.scan(dataset).schema for dataset in columns})
        catalog.register_missing(spark.createDataFrame([(None, dataset, None) for dataset in columns], "db_id int, db_name string, user_id int"))
    return list(columns)
