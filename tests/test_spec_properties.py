"""Random specs agree with a plain Python reading of the spec rules."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from facetry import facet_filter

UTC = dt.timezone.utc
BASE = dt.datetime(2017, 5, 1, tzinfo=UTC)
ROWS = [
    (
        i,
        None if i % 7 == 0 else (i % 13) / 4 - 1,
        None if i % 5 == 0 else ["Md", "md", "ml", " ml", "mb_lg"][i % 5],
        BASE + dt.timedelta(hours=7 * i, seconds=i),
        None if i % 3 == 0 else bool(i % 2),
    )
    for i in range(60)
]
SCHEMA = "k int, x double, s string, ts timestamp, b boolean"

numbers = st.one_of(
    st.integers(-3, 4),
    st.sampled_from(["-1.5", "0", "0.25", "2", "2.75"]),
    st.floats(-3, 4, allow_nan=False).map(lambda f: round(f, 2)),
)
days = st.integers(0, 20).map(lambda d: (BASE + dt.timedelta(days=d)).strftime("%Y-%m-%d"))
stamps = st.integers(0, 400).map(lambda h: (BASE + dt.timedelta(hours=h)).strftime("%Y-%m-%d %H:%M:%S"))


def entry():
    return st.one_of(
        st.tuples(st.just("numeric"), st.sampled_from(["k", "x"]), st.lists(numbers, min_size=2, max_size=2)),
        st.tuples(st.just("date"), st.just("ts"), st.lists(days, min_size=2, max_size=2)),
        st.tuples(st.just("timestamp"), st.just("ts"), st.lists(st.one_of(days, stamps), min_size=2, max_size=2)),
        st.tuples(st.just("string"), st.just("s"), st.lists(st.sampled_from(["Md", "ml", " ml", "MB", None]), max_size=3)),
        st.tuples(st.just("boolean"), st.just("b"), st.lists(st.sampled_from([True, "false", None]), max_size=2)),
    )


def parse_ts(text):
    fmt = "%Y-%m-%d %H:%M:%S" if " " in text else "%Y-%m-%d"
    return dt.datetime.strptime(text, fmt).replace(tzinfo=UTC)


def matches(row, key, col, values):
    k, x, s, ts, b = row
    v = {"k": k, "x": x, "s": s, "ts": ts, "b": b}[col]
    if key in ("string", "boolean"):
        if not values:
            return True
        wanted = [({"false": False}.get(w, w) if key == "boolean" else w) for w in values]
        return (v is None and None in wanted) or (v is not None and v in [w for w in wanted if w is not None])
    if v is None:
        return False
    lo, hi = values
    if key == "numeric":
        return Decimal(str(lo)) <= Decimal(repr(v) if isinstance(v, float) else v) <= Decimal(str(hi))
    if key == "date":
        return parse_ts(lo).date() <= v.astimezone(UTC).date() <= parse_ts(hi).date()
    return parse_ts(lo) <= v <= parse_ts(hi)


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(entry(), max_size=3))
def test_random_specs(spark, entries):
    df = spark.createDataFrame(ROWS, SCHEMA)
    spec = {}
    for key, col, values in entries:
        spec.setdefault(key, []).append({col: values})
    got = sorted(r.k for r in facet_filter(df, spec).collect())
    want = sorted(r[0] for r in ROWS if all(matches(r, key, col, values) for key, col, values in entries))
    assert got == want, spec
