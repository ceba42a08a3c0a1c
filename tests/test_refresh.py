"""The refreshed catalog and its facet menu: newest versions, untouched files, reruns."""

import datetime as dt

import pytest

from facetry.jobs import refresh
from facetry.jobs.common import read_table
from facetry.plans.menu import StoredMenu
from facetry.plans.refresh import refresh_newest
from facetry.session import new_run_dir
from facetry.sources.dated import DatedTable
from tests.conftest import duck_views
from tests.helpers import bag, same_rows


def day(d):
    return dt.date(2020, 1, d)


def at(hour):
    return dt.datetime(2020, 2, 1, hour, tzinfo=dt.timezone.utc)


COLUMNS = "key string, updated timestamp, day date, v double, extra int"


@pytest.fixture
def table(spark):
    rows = [("a", at(1), day(1), 1.0, 1), ("b", at(1), day(2), None, 2), ("c", at(5), day(3), 3.0, 3), ("d", at(1), None, float("nan"), 4)]
    return DatedTable.create(spark.createDataFrame(rows, COLUMNS), new_run_dir(spark, "test_dated"), "day")


def test_only_touched_dates_are_written(spark, table):
    before = table.folders()
    arriving = [
        ("a", at(2), day(2), 9.0, "f2", 1), ("a", at(2), day(3), 8.0, "f1", 7), ("c", at(5), day(1), 0.0, "f1", 1),  # c is as old as the stored one
        ("e", at(1), day(4), 5.0, "f1", 2), (None, at(1), day(1), 1.0, "f1", 3), ("f", None, day(1), 1.0, "f1", 4),
    ]
    incoming = spark.createDataFrame(arriving, "key string, updated timestamp, day date, v double, file string, line int")
    aside = refresh_newest(table, incoming, "key", "updated", ["file", "line"])
    assert sorted((r.key or "") for r in aside.collect()) == ["", "f"]
    got = {r.key: (r.day, r.extra) for r in table.read().collect()}
    assert got == {"a": (day(3), None), "b": (day(2), 2), "c": (day(3), 3), "d": (None, 4), "e": (day(4), None)}
    after = table.folders()
    # a left its day, which is empty now; the days of b and d keep their files.
    assert set(after) == {day(2), day(3), day(4), None}
    assert (after[day(2)], after[None]) == (before[day(2)], before[None]) and after[day(3)] != before[day(3)]
    assert table.read(version=table.versions()[0]).count() == 4

    versions = table.versions()
    refresh_newest(table, incoming, "key", "updated", ["file", "line"])
    assert table.versions() == versions


def test_stopped_writes_are_not_read(spark, table, monkeypatch):
    expected = bag(table.read().collect())
    stopped = spark.createDataFrame([("x", at(1), day(1), 1.0, 1)], COLUMNS)
    with monkeypatch.context() as patch:
        patch.setattr(spark, "createDataFrame", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.replace(stopped, [day(1)])
    assert bag(table.read().collect()) == expected
    table.replace(stopped, [day(1)])
    assert {r.key for r in table.read([day(1)]).collect()} == {"x"}
    table.replace(stopped.limit(0), list(table.folders()))
    assert table.read().count() == 0


def test_catalog_refresh_matches_sql(spark, odd):
    duck = duck_views(odd)
    duck.register("export_rows", refresh.exported_events(read_table(spark, odd, "feed_lines")).drop("source").toArrow())
    ok, got, want = same_rows(refresh.catalog_refresh_job(spark, odd), duck.sql(refresh.CATALOG_REFRESH_SQL))
    assert ok, (got, want)


def test_menu_of_an_empty_dataset(spark, table):
    menu = StoredMenu(table, new_run_dir(spark, "test_menu"), ["key", "v", "updated"])
    assert set(menu.refresh()) == {day(1), day(2), day(3), None}
    table.replace(table.read([day(1)]), list(table.folders()))
    assert set(menu.refresh()) == {day(1), day(2), day(3), None}
    assert {(r.column_name, r.value, r.n) for r in menu.read().collect()} == {("key", "a", 1), ("v", None, 1), ("updated", None, 1)}
    table.replace(table.read([day(2)]), [day(1)])
    menu.refresh()
    assert {(r.column_name, r.value, r.n) for r in menu.read().collect()} == {("v", None, 0), ("updated", None, 0)}
