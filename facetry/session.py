"""Where jobs keep the files they write.

Jobs that write tables or cut lineage put their files under the shared folder
the cluster names in ``spark.checkpoint.dir``. When a session has none (a bare
local session), the warehouse folder is used instead, which is shared storage
on a real cluster as well.
"""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from the warehouse when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_facetry_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the shared folder, unique to this call."""
    safe = re.sub(r"[^a-z0-9_]+", "_", label.lower())
    return f"{shared_dir(spark)}/{safe}-{uuid.uuid4().hex[:12]}"


def new_database(spark: SparkSession, label: str) -> str:
    """Create an empty namespace whose tables live in a fresh shared folder."""
    safe = re.sub(r"[^a-z0-9_]+", "_", label.lower())
    name = f"{safe}_{uuid.uuid4().hex[:10]}"
    location = new_run_dir(spark, label)
    spark.sql(f"CREATE DATABASE `{name}` LOCATION '{location}'")
    return name


def small_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A frame of a few rows that Spark keeps in its plan, so that no Python process has to hand them over."""
    fields = to_arrow_schema(T.StructType.fromDDL(schema))
    columns = zip(*rows) if rows else [()] * len(fields)
    return spark.createDataFrame(pa.table([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=fields))


def quote_ident(name: str) -> str:
    """Back-quote an identifier for SQL text, doubling inner back quotes."""
    return "`" + name.replace("`", "``") + "`"
