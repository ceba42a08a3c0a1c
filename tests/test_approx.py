"""Approximate statistics against exact answers on built, skewed data."""

import collections
import random

from facetry.operators import approx as ops


def test_frequent_items_bounds(spark):
    rng = random.Random(7)
    values = []
    for i in range(60000):
        r = rng.random()
        if r < 0.3:
            values.append("hot")
        elif r < 0.32:
            values.append("warm")
        elif r < 0.33:
            values.append(None)
        else:
            values.append(f"w{int(rng.paretovariate(1.1)) % 5000}")
    df = spark.createDataFrame([(v,) for v in values], "item string").repartition(6)
    support, error = 0.01, 0.001
    got = {r.item: r.est_n for r in ops.frequent_items(df, "item", support, error).collect()}
    exact = collections.Counter(v for v in values if v is not None)
    n = len(values)
    assert {k for k, c in exact.items() if c >= support * n} <= set(got)
    assert not {k for k, c in exact.items() if c < (support - error) * n} & set(got)
    assert all(exact[k] - error * n <= v <= exact[k] for k, v in got.items())


def test_cardinality_within_five_percent(spark):
    rows = [(i % 997, f"s{i % 5003}", None if i % 2 else "x") for i in range(40000)]
    df = spark.createDataFrame(rows, "a int, b string, c string")
    got = {r.column_name: r.distinct_estimate for r in ops.approx_cardinality(df, ["a", "b", "c"]).collect()}
    for col, exact in (("a", 997), ("b", 5003), ("c", 1)):
        assert abs(got[col] - exact) <= 0.05 * exact
    empty = ops.approx_cardinality(df.limit(0), ["a", "c"]).collect()
    assert sorted(map(tuple, empty)) == [("a", 0.0), ("c", 0.0)]


def test_quantiles_rank_error(spark):
    values = [float(i % 1000) / 10 for i in range(50000)]
    df = spark.createDataFrame([(v,) for v in values], "mag double")
    rows = ops.approx_quantiles(df, "mag", [0.1, 0.5, 0.9], value_name="mag_q").collect()
    s = sorted(values)
    n = len(s)
    import bisect

    for r in rows:
        lo, hi = bisect.bisect_left(s, r.mag_q), bisect.bisect_right(s, r.mag_q)
        assert r.mag_q in set(values)
        assert lo - 0.001 * n <= r.p * n <= hi + 0.001 * n


def test_frequent_items_rejects_error_not_below_support(spark):
    import pytest

    df = spark.createDataFrame([("a",)], "item string")
    with pytest.raises(ValueError):
        ops.frequent_items(df, "item", support=0.01, error=0.01)
