"""The facet filter: a dataset's rows that meet every predicate of a spec.

The spec becomes one boolean Column over the dataset's own columns with
literals typed like those columns, so Catalyst pushes the ranges and value
lists into the Parquet scan and the filter adds no exchange. Every column is
kept; rows come back as stored, repeats included.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame

from facetry.functions.spec import spec_condition


def facet_filter(df: DataFrame, spec: Any, time_zone: str = "UTC") -> DataFrame:
    """Rows of ``df`` matching the spec (a mapping or its JSON text)."""
    condition = spec_condition(spec, df.schema, time_zone)
    return df if condition is None else df.filter(condition)


def result_repartition(
    df: DataFrame, spec: Any, num_partitions: int = 4, time_zone: str = "UTC"
) -> tuple[DataFrame, list[str]]:
    """The filter's result spread round-robin over ``num_partitions`` partitions.

    Returns the frame and its column names in dataset order. Only callers that
    hand partitions to separate consumers need this; the shuffle it costs is
    why ``facet_filter`` does not do it.
    """
    result = facet_filter(df, spec, time_zone).repartition(num_partitions)
    return result, result.columns
