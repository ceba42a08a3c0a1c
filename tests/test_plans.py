"""Plan shapes: pushed filters, no exchange in the filter, one scan for bounds."""

import contextlib
import io
import re

from facetry.jobs import facets


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_flagship_filter_is_pushed_and_unshuffled(spark, sf001):
    df = facets.facet_filter_job(spark, sf001)
    text = plan_text(df)
    assert "Exchange" not in text
    assert "PushedFilters: [IsNotNull(mag), IsNotNull(rms), IsNotNull(time), In(mag_type" in text
    assert "GreaterThanOrEqual(time," in text
    assert "Python" not in text and "ArrowEval" not in text


def test_bounds_read_one_scan_and_only_needed_columns(spark, sf001):
    text = plan_text(facets.facet_bounds_job(spark, sf001))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.M)) == 1
    assert "ReadSchema: struct<time:timestamp,event_date:date,mag:double,place:string,depth_error:decimal(7,3)>" in text


def test_profile_groups_once(spark, sf001):
    text = plan_text(facets.facet_profile_job(spark, sf001))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.M)) == 1
    assert len(re.findall(r"^\(\d+\) Exchange", text, re.M)) == 1


def test_key_lookup_shuffles_each_side_once(spark, sf001):
    from facetry.jobs import keyed

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(keyed.key_exists_job(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert len(re.findall(r"^\(\d+\) Exchange", text, re.M)) == 2
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.M)) == 2


def test_word_count_combines_before_the_shuffle(spark, sf001):
    from facetry.jobs import text as text_jobs

    text = plan_text(text_jobs.word_count_job(spark, sf001))
    assert "partial_count" in text
