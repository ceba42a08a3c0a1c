"""Catalog round trips: ingest, discover, filter, drop."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from facetry.functions.types import describe_rows, family_of
from facetry.sources.files import list_files


def test_families():
    cases = {
        T.ByteType(): "numeric", T.ShortType(): "numeric", T.IntegerType(): "numeric", T.LongType(): "numeric",
        T.FloatType(): "numeric", T.DoubleType(): "numeric", T.DecimalType(21, 0): "numeric",
        T.TimestampType(): "timestamp", T.TimestampNTZType(): "timestamp", T.DateType(): "date",
        T.BooleanType(): "boolean", T.BinaryType(): "binary", T.StringType(): "string",
        T.ArrayType(T.IntegerType()): "string",
    }
    for dtype, family in cases.items():
        assert family_of(dtype) == family, dtype


def test_describe_names():
    schema = T.StructType([T.StructField("d", T.DecimalType(7, 3)), T.StructField("t", T.ArrayType(T.StringType()))])
    assert describe_rows(schema) == [("d", 1, "DECIMAL(7,3)", "numeric"), ("t", 2, "ARRAY<STRING>", "string")]


# Ingest requests and file lines made up for the test.
REQUESTS = [
    (1, "/f/q.csv", "Quakes", ",", 7, dt.datetime(2017, 1, 1)),
    (2, "/f/q.csv", "quakes", ",", 8, dt.datetime(2017, 1, 2)),
    (3, "/f/s.csv", "bad name", ",", 7, dt.datetime(2017, 1, 3)),
    (4, "/f/s.csv", "stations", None, 7, dt.datetime(2017, 1, 4)),
    (5, "/f/missing.csv", "lost", ",", 7, dt.datetime(2017, 1, 5)),
    (6, "/f/s.csv", "station_x", ";", 7, dt.datetime(2017, 1, 6)),
    (0, "/f/s.csv", "QUAKES", ",", 9, dt.datetime(2017, 1, 2)),
]
LINES = [
    ("/f/q.csv", 1, "id,mag,when,mag"),
    ("/f/q.csv", 2, "a,1.5,2017-05-01,x"),
    ("/f/q.csv", 3, "b,2,2017-05-02,y"),
    ("/f/s.csv", 1, "code;ok"),
    ("/f/s.csv", 2, "S1;true"),
]


def test_list_files_gives_names_as_they_are(spark, tmp_path):
    names = ["a, b", "c,d", "e f", "g=1"]
    for name in names:
        (tmp_path / name).mkdir()
    assert list_files(spark, str(tmp_path)) == names
    assert list_files(spark, str(tmp_path / "g=1")) == list_files(spark, str(tmp_path / "missing")) == []
