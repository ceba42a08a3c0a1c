"""Small file-system checks through Spark's Hadoop configuration, so they
work on any storage Spark can write to."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def write_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its _SUCCESS marker exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is missing)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    found = fs.listStatus(p)
    if not len(found):
        return []
    # All paths come in one text, since a call for each name takes long in large folders.
    jvm = spark.sparkContext._jvm
    paths = jvm.org.apache.commons.lang3.ArrayUtils.toString(jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(found))
    return sorted(f",{paths[1:-1]}".split(f",{found[0].getPath().getParent().toString()}/")[1:])


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file at ``path`` (overwriting one that exists)."""
    fs, p = _fs_path(spark, path)
    fs.create(p, True).close()
