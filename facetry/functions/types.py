"""Type names and the six facet families.

A column's family decides how a facet is shown and filtered: numeric, date and
timestamp columns get range facets, boolean, binary and string columns get
value lists. Arrays, maps, structs and anything else fall in the string family
and are carried through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FAMILIES = ("numeric", "timestamp", "date", "boolean", "binary", "string")
RANGE_FAMILIES = ("numeric", "date", "timestamp")
LIST_FAMILIES = ("string", "boolean", "binary")

INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def family_of(dtype: T.DataType) -> str:
    """The facet family of a Spark type."""
    if isinstance(dtype, T.NumericType):
        return "numeric"
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return "timestamp"
    if isinstance(dtype, T.DateType):
        return "date"
    if isinstance(dtype, T.BooleanType):
        return "boolean"
    if isinstance(dtype, T.BinaryType):
        return "binary"
    return "string"


def type_name(dtype: T.DataType) -> str:
    """Upper-case simple type name: STRING, INT, DECIMAL(7,3), ARRAY<STRING>."""
    return dtype.simpleString().upper()


DESCRIBE_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType(), False),
        T.StructField("ordinal", T.IntegerType(), False),
        T.StructField("data_type", T.StringType(), False),
        T.StructField("family", T.StringType(), False),
    ]
)


def describe_rows(schema: T.StructType) -> list[tuple[str, int, str, str]]:
    """(column_name, 1-based ordinal, type name, family) for each field."""
    return [
        (f.name, i + 1, type_name(f.dataType), family_of(f.dataType))
        for i, f in enumerate(schema.fields)
    ]


def describe_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A small DataFrame listing the columns of ``schema`` with type and family.

    Its size is the number of columns, never the number of rows.
    """
    return spark.createDataFrame(describe_rows(schema), DESCRIBE_SCHEMA)
