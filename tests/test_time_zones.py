"""Answers do not depend on the session time zone: spec dates and CSV instants are UTC."""

import pytest

from facetry.jobs import delimited, facets


@pytest.fixture()
def other_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_filters_and_parsing_ignore_session_zone(spark, sf001, other_zone):
    counts = {
        "flagship": facets.facet_filter_job(spark, sf001).count(),
        "days": facets.filter_date_range_job(spark, sf001).count(),
        "instants": facets.filter_timestamp_range_job(spark, sf001).count(),
    }
    instants = sorted(r.time.timestamp() for r in delimited.csv_scan_job(spark, sf001).select("time").collect() if r.time)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert counts == {
        "flagship": facets.facet_filter_job(spark, sf001).count(),
        "days": facets.filter_date_range_job(spark, sf001).count(),
        "instants": facets.filter_timestamp_range_job(spark, sf001).count(),
    }
    assert instants == sorted(r.time.timestamp() for r in delimited.csv_scan_job(spark, sf001).select("time").collect() if r.time)
