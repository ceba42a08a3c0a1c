"""Folding newly delivered rows into a stored dataset that holds each key once.

Of each key the newest version stays, whichever side it comes from. Only dates
that gain or lose a row are written again: those of the new versions and those
under which the replaced versions were stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetry.operators.joins import join_lookup
from facetry.session import new_run_dir
from facetry.sources.dated import DatedTable


def newest_rows(df: DataFrame, key: str, updated: str, then_by: Sequence[str] = ()) -> DataFrame:
    """One row per key: that with the latest timestamp ``updated``.

    Of several, the first by ``then_by`` stays, or any of them if none is given.
    A partial aggregate comes before the shuffle, so a key with very many
    versions doesn't gather them in one task.
    """
    order = F.struct((-F.unix_micros(updated)).alias("age"), *then_by)
    return df.groupBy(key).agg(F.min_by(F.struct("*"), order).alias("row")).select("row.*")


def refresh_newest(table: DatedTable, incoming: DataFrame, key: str, updated: str, then_by: Sequence[str] = ()) -> DataFrame:
    """Fold ``incoming`` into ``table``; returns the incoming rows set aside for want of a key or timestamp.

    A stored version stays unless an incoming one is newer, so folding in the
    same rows again changes nothing, and no new version of the table is made
    then. A winning row counts as a whole: columns it lacks are null. Incoming
    columns that the table doesn't have are used for ``then_by`` only.
    """
    spark, work = table.spark, new_run_dir(table.spark, "refresh")
    incoming.write.parquet(f"{work}/incoming")
    arrived = spark.read.parquet(f"{work}/incoming")
    usable = F.col(key).isNotNull() & F.col(updated).isNotNull()
    newest = newest_rows(arrived.filter(usable), key, updated, then_by)

    # The stored side gives three columns, and only rows whose key has arrived.
    stored = table.read().select(F.col(key), F.col(updated).alias("_updated"), F.col(table.date_col).alias("_date"), F.lit(True).alias("_held"))
    held = join_lookup(stored, newest.select(key), key, F.length(F.col(key).cast("string")) + F.lit(32))
    newest.join(held, key, "left").filter(F.col("_held").isNull() | (F.col(updated) > F.col("_updated"))).write.parquet(f"{work}/changes")
    changes = spark.read.parquet(f"{work}/changes")

    dates = changes.select(F.col(table.date_col).alias("date")).unionByName(changes.filter("_held").select(F.col("_date").alias("date")))
    touched = [r.date for r in dates.distinct().collect()]
    if touched:
        others = table.read(touched).join(changes.select(key), key, "left_anti")
        new = changes.select(*[c for c in table.schema.names if c in changes.columns])
        table.replace(others.unionByName(new, allowMissingColumns=True), touched)
    return arrived.filter(~usable)
