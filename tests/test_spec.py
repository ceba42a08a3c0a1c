"""Facet spec semantics on a small earthquake file."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from facetry import FacetSpecError, facet_filter
from facetry.functions.spec import parse_spec, spec_is_valid

SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("mag", T.DoubleType()),
        T.StructField("magType", T.StringType()),
        T.StructField("rms", T.DoubleType()),
        T.StructField("place", T.StringType()),
    ]
)

UTC = dt.timezone.utc
# Earthquake rows made up for the test.
ROWS = [
    (1, dt.datetime(2017, 5, 1, 0, 0, 0, tzinfo=UTC), 1.2, "Md", 2.0, "North Ridge, A"),
    (2, dt.datetime(2017, 5, 1, 12, 30, 0, 250000, tzinfo=UTC), 2.5, "mb_lg", 2.33, "O'Hara Bay"),
    (3, dt.datetime(2017, 5, 2, 0, 0, 0, tzinfo=UTC), 3.1, "md", 2.1, "South Flat"),
    (4, dt.datetime(2017, 5, 2, 23, 59, 59, 999000, tzinfo=UTC), None, "Md", 2.34, "South Flat"),
    (5, dt.datetime(2017, 5, 3, 8, 0, 0, tzinfo=UTC), -0.4, None, 0.1, "East Cape"),
    (6, dt.datetime(2017, 5, 4, 9, 0, 0, tzinfo=UTC), 4.8, "ml", None, "East Cape"),
]


@pytest.fixture(scope="module")
def quakes(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


CASES = [
    ({"String": [{"magType": ["Md", "mb_lg"]}]}, [1, 2, 4]),
    ({"numeric": [{"rms": ["2.0", "2.33"]}]}, [1, 2, 3]),
    ({"String": [{"magType": ["Md", "mb_lg"]}], "numeric": [{"rms": ["2.0", "2.33"]}]}, [1, 2]),
    ({"numeric": [{"rms": [2.0, 2.33]}, {"mag": [2, 4]}]}, [2, 3]),
    ({"timestamp": [{"time": ["2017-05-01", "2017-05-02"]}]}, [1, 2, 3]),
    ({"date": [{"time": ["2017-05-01", "2017-05-02"]}]}, [1, 2, 3, 4]),
    ({"string": [{"place": ["O'Hara Bay"]}]}, [2]),
    ({}, [1, 2, 3, 4, 5, 6]),
    ({"string": [{"magType": []}]}, [1, 2, 3, 4, 5, 6]),
    ({"string": [{"magType": ["ml", None]}]}, [5, 6]),
    ({"numerics": [{"mag": [1, 3]}]}, [1, 2]),
    ({"numeric": [{"mag": [4, 2]}]}, []),
    ({"numeric": [{"id": ["1.5", "3.5"]}]}, [2, 3]),
    ({"string": [{"id": ["1", "3"]}]}, [1, 3]),
    ({"NUMERIC": [{"mag": [-1, 2]}], "numeric": [{"mag": [1, 5]}]}, [1]),
    ({"timestamp": [{"time": ["2017-05-01 12:30:00", "2017-05-02 00:00:00"]}]}, [2, 3]),
]


@pytest.mark.parametrize("spec,ids", CASES)
def test_spec_cases(quakes, spec, ids):
    got = sorted(r.id for r in facet_filter(quakes, spec).collect())
    assert got == ids


def test_spec_as_json_text(quakes):
    got = sorted(r.id for r in facet_filter(quakes, '{"String": [{"magType": ["Md", "mb_lg"]}]}').collect())
    assert got == [1, 2, 4]


@pytest.mark.parametrize(
    "spec",
    [
        {"geo": [{"place": ["x"]}]},
        {"string": [{"nope": ["x"]}]},
        {"numeric": [{"mag": [1]}]},
        {"numeric": [{"mag": [1, None]}]},
        {"numeric": [{"mag": ["a", 2]}]},
        {"numeric": [{"magType": [1, 2]}]},
        {"date": [{"time": ["2017/05/01", "2017-05-02"]}]},
        {"string": "Md"},
        ["not", "an", "object"],
        "{cut off",
    ],
)
def test_invalid_specs(quakes, spec):
    assert not spec_is_valid(spec, SCHEMA)
    with pytest.raises(FacetSpecError):
        facet_filter(quakes, spec)


def test_keys_and_forms_are_parsed_case_insensitively():
    preds = parse_spec({"Numerics": [{"mag": [0, 1]}], "DATE": [{"time": ["2017-05-01", "2017-05-01"]}]}, SCHEMA)
    assert [(p.form, p.column) for p in preds] == [("range", "mag"), ("days", "time")]


def test_filter_keeps_schema_and_repeats(spark, quakes):
    doubled = quakes.unionAll(quakes)
    out = facet_filter(doubled, {"String": [{"magType": ["Md"]}]})
    assert out.schema == quakes.schema
    assert out.count() == 4


def test_integer_and_decimal_bounds_round_inwards(spark):
    schema = "k int, d decimal(7,3), b bigint"
    from decimal import Decimal

    df = spark.createDataFrame([(1, Decimal("1.190"), 5), (2, Decimal("1.191"), 6), (3, Decimal("3.160"), 7)], schema)
    assert sorted(r.k for r in facet_filter(df, {"numeric": [{"d": [1.19, 3.16]}]}).collect()) == [1, 2, 3]
    assert sorted(r.k for r in facet_filter(df, {"numeric": [{"d": ["1.1905", 3.16]}]}).collect()) == [2, 3]
    assert sorted(r.k for r in facet_filter(df, {"numeric": [{"b": [5.5, 1e30]}]}).collect()) == [2, 3]
    assert sorted(r.k for r in facet_filter(df, {"string": [{"d": ["1.19", "9"]}]}).collect()) == [1]


def test_boolean_and_binary_value_lists(spark):
    df = spark.createDataFrame(
        [(1, True, bytearray(b"\x01\xab")), (2, False, None), (3, None, bytearray(b"\x02"))],
        "k int, r boolean, w binary",
    )
    assert [r.k for r in facet_filter(df, {"boolean": [{"r": ["TRUE"]}]}).collect()] == [1]
    assert sorted(r.k for r in facet_filter(df, {"boolean": [{"r": [False, None]}]}).collect()) == [2, 3]
    assert [r.k for r in facet_filter(df, {"binary": [{"w": ["01ab"]}]}).collect()] == [1]


def test_timestamp_ntz_and_date_columns(spark):
    df = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 5, 0, 0), dt.date(2024, 1, 5)), (2, dt.datetime(2024, 1, 20, 0, 0, 1), dt.date(2024, 1, 21))],
        "k int, ts timestamp_ntz, d date",
    )
    assert [r.k for r in facet_filter(df, {"timestamp": [{"ts": ["2024-01-05", "2024-01-20"]}]}).collect()] == [1]
    assert sorted(r.k for r in facet_filter(df, {"date": [{"ts": ["2024-01-05", "2024-01-20"]}]}).collect()) == [1, 2]
    assert [r.k for r in facet_filter(df, {"date": [{"d": ["2024-01-01", "2024-01-20"]}]}).collect()] == [1]
    assert [r.k for r in facet_filter(df, {"timestamp": [{"d": ["2024-01-05 00:00:01", "2024-01-30"]}]}).collect()] == [2]


def test_bounds_beyond_a_type_and_wide_decimals(spark):
    from decimal import Decimal

    wide = Decimal("12345678901234567890123456789012345.678")
    df = spark.createDataFrame([(1, Decimal("1.5"), 5, wide), (2, Decimal("-1.5"), -5, -wide)], "k int, d decimal(7,3), b bigint, w decimal(38,3)")
    ids = lambda spec: sorted(r.k for r in facet_filter(df, spec).collect())
    assert ids({"numeric": [{"d": [0, 1e30]}]}) == [1]
    assert ids({"numeric": [{"b": [0, "1e1000000"]}]}) == [1]
    assert ids({"numeric": [{"d": ["1e30", "1e31"]}]}) == []
    assert ids({"numeric": [{"w": [str(wide), "1e60"]}]}) == [1]
    assert ids({"string": [{"b": ["1e1000000", -5]}]}) == [2]


def test_entries_under_repeated_keys_all_count(quakes):
    spec = '{"string": [{"magType": ["Md"]}], "string": [{"magType": ["mb_lg"]}]}'
    assert facet_filter(quakes, spec).count() == 0


def test_list_values_have_the_type_of_their_column():
    assert not spec_is_valid({"string": [{"magType": [5]}]}, SCHEMA)
    assert spec_is_valid({"string": [{"magType": ["5"]}]}, SCHEMA)
