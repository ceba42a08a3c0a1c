"""Rows that arrive too late are set aside, whatever the micro-batches and also after a restart."""

import datetime as dt

import pytest

from facetry.session import new_run_dir
from facetry.streaming.late import LateFilter


def _at(day, second=0):
    return dt.datetime(2021, 3, day, 0, 0, second, tzinfo=dt.timezone.utc)


# (id, delivery, updated, kind, late): rows of kind "other" don't match, but count for what is newest.
ROWS = [
    (1, 1, _at(5), "quake", False), (2, 1, _at(1), "quake", False),
    (3, 2, _at(3), "quake", False), (4, 2, _at(2, 59), "quake", True), (5, 2, _at(9), "other", None),
    (6, 3, _at(7), "quake", False), (7, 3, _at(6, 59), "quake", True), (8, 3, _at(20), "quake", False), (9, 3, _at(6), None, None),
    (10, 4, _at(17), "quake", True), (11, 4, _at(18), "quake", False),
]


def test_a_replayed_batch_changes_nothing(spark):
    df = spark.createDataFrame(ROWS, "id int, delivery int, updated timestamp, kind string, expected boolean")
    sink = LateFilter(new_run_dir(spark, "test_late"), {"string": [{"kind": ["quake"]}]}, "delivery", "updated")
    # The second delivery comes in two parts; its own newest row doesn't count for the second part.
    parts = [df.filter("delivery = 1 OR id = 5"), df.filter("id IN (3, 4)"), df.filter("delivery > 2")]
    for number, part in [(0, parts[0]), (1, parts[1]), (1, parts[1]), (2, parts[2]), (2, parts[2])]:
        sink(part, number)
    assert sorted(r.id for r in sink.late.rows(spark).collect()) == [4, 7, 10]
    assert sorted(r.id for r in sink.on_time.rows(spark).collect()) == [1, 2, 3, 6, 8, 11]
