"""Datasets cut into parts by several columns: even parts, short ranges, files left unread."""

import datetime as dt
import os
import random

import pytest
from facetry.plans.layout import ClusteredDataset, even_slices
from facetry.session import new_run_dir


def _shares(parts, low, high, values):
    """The share of rows in a range and the share of parts whose bounds it meets."""
    held = sum(low <= v <= high for v in values if v is not None)
    met = sum(lo is not None and lo <= high and hi >= low for lo, hi in parts)
    return held / len(values), met / len(parts)


def test_frequent_values_and_unread_parts(spark):
    pick, start = random.Random(2), dt.datetime(2020, 1, 1)
    rows = [(i, start + dt.timedelta(minutes=i // 3), pick.choice([1.0, 1.0, 1.0, None, float("nan"), pick.random()])) for i in range(4000)]
    df = spark.createDataFrame(rows, "id int, at timestamp_ntz, `a b` double")
    stored = ClusteredDataset.create(df, new_run_dir(spark, "test_layout"), even_slices(["at", "a b"], 40))
    assert stored.bounds().count() == 36
    assert max(r.n_rows for r in stored.bounds().collect()) < 2.2 * 4000 / 36
    ranges = {"a b": (0.1, 0.2), "id": (0, 3000)}
    assert {r.id for r in stored.read(ranges).collect()} == {i for i, _, v in rows if v is not None and 0.1 <= v <= 0.2 and i <= 3000}
    opened = stored.read({"at": (start, start + dt.timedelta(minutes=50))})
    scanned = [line for line in opened._jdf.queryExecution().executedPlan().toString().splitlines() if "PartitionFilters" in line]
    assert scanned and "part" in scanned[0].split("PartitionFilters")[1]
    assert opened.count() == 153


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_few_rows(spark, rows):
    df = spark.createDataFrame(rows, "id int, v double")
    stored = ClusteredDataset.create(df, new_run_dir(spark, "test_layout"), {"v": 4})
    assert stored.read().count() == len(rows)
    assert stored.bounds().count() == len(rows)
