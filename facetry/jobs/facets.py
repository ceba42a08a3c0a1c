"""Facet jobs over the earthquake catalog: filters, value lists and bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from facetry.jobs.common import read_table
from facetry.jobs.catalog import QUAKE_COLUMNS
from facetry.operators import facets as ops
from facetry.operators.filters import facet_filter, result_repartition
from facetry.operators.keyed import latest_row_per_key
from facetry.operators.requests import answer_requests, request_column_usage, validate_requests

DATASET = "quake_events"

# The flagship request: three value-list magnitude scales, magnitude and rms
# ranges (one bound sent as text, one family key in its old plural spelling),
# a two-week origin-time window and an empty list that adds nothing.
FLAGSHIP_SPEC = {
    "String": [{"mag_type": ["Md", "mb_lg", "ml"]}],
    "numerics": [{"mag": [0.5, "3"]}, {"rms": [0, 0.5]}],
    "timestamp": [{"time": ["2017-05-01", "2017-05-15"]}],
    "string": [{"status": []}],
}

# The same selection without its magnitude-scale list, for drill-down counts.
DRILLDOWN_SPEC = {
    "numerics": [{"mag": [0.5, "3"]}, {"rms": [0, 0.5]}],
    "timestamp": [{"time": ["2017-05-01", "2017-05-15"]}],
}

# The demo request: magnitude scale Md or mb_lg.
DEMO_SPEC = {"String": [{"mag_type": ["Md", "mb_lg"]}]}

NUMERIC_RANGE_SPEC = {"numeric": [{"rms": ["2.0", "2.33"]}]}
DATE_RANGE_SPEC = {"date": [{"time": ["2017-05-01", "2017-05-31"]}]}
TIMESTAMP_RANGE_SPEC = {"timestamp": [{"updated": ["2017-05-05", "2017-05-20 12:00:00"]}]}
EQUALS_SPEC = {"string": [{"place": ["6 km SSW of Orvanta Flats, Kestria"]}]}
IN_WITH_NULL_SPEC = {"string": [{"mag_type": ["ml", None]}]}
BOOLEAN_SPEC = {"boolean": [{"reviewed": ["true"]}]}

BOUNDS_COLUMNS = ["mag", "time", "event_date", "depth_error", "place"]

FACET_FILTER_SQL = """
SELECT * FROM quake_events
WHERE mag_type IN ('Md', 'mb_lg', 'ml')
  AND mag BETWEEN 0.5 AND 3 AND rms BETWEEN 0 AND 0.5
  AND time BETWEEN TIMESTAMPTZ '2017-05-01 00:00:00+00' AND TIMESTAMPTZ '2017-05-15 00:00:00+00'
"""
FILTER_NUMERIC_RANGE_SQL = "SELECT * FROM quake_events WHERE rms BETWEEN 2.0 AND 2.33"
FILTER_DATE_RANGE_SQL = """
SELECT * FROM quake_events
WHERE time >= TIMESTAMPTZ '2017-05-01 00:00:00+00' AND time < TIMESTAMPTZ '2017-06-01 00:00:00+00'
"""
FILTER_TIMESTAMP_RANGE_SQL = """
SELECT * FROM quake_events
WHERE updated BETWEEN TIMESTAMPTZ '2017-05-05 00:00:00+00' AND TIMESTAMPTZ '2017-05-20 12:00:00+00'
"""
FILTER_EQUALS_SQL = "SELECT * FROM quake_events WHERE place = '6 km SSW of Orvanta Flats, Kestria'"
FILTER_IN_SQL = "SELECT * FROM quake_events WHERE mag_type IN ('Md', 'mb_lg')"
FILTER_IN_WITH_NULL_SQL = "SELECT * FROM quake_events WHERE mag_type = 'ml' OR mag_type IS NULL"
FILTER_BOOLEAN_EQUALS_SQL = "SELECT * FROM quake_events WHERE reviewed"
FACET_VALUES_SQL = "SELECT DISTINCT mag_type FROM quake_events"
FACET_VALUE_COUNTS_SQL = "SELECT place, count(*) AS n FROM quake_events GROUP BY place"
FACET_BOUNDS_SQL = """
SELECT min(mag) AS min_mag, max(mag) AS max_mag, min(time) AS min_time, max(time) AS max_time,
       min(event_date) AS min_event_date, max(event_date) AS max_event_date,
       min(depth_error) AS min_depth_error, max(depth_error) AS max_depth_error,
       min(place) AS min_place, max(place) AS max_place
FROM quake_events
"""
FACET_DRILLDOWN_COUNTS_SQL = """
SELECT mag_type, count(*) AS n FROM quake_events
WHERE mag BETWEEN 0.5 AND 3 AND rms BETWEEN 0 AND 0.5
  AND time BETWEEN TIMESTAMPTZ '2017-05-01 00:00:00+00' AND TIMESTAMPTZ '2017-05-15 00:00:00+00'
GROUP BY mag_type
"""
FILTERED_BOUNDS_SQL = """
SELECT min(mag) AS min_mag, max(mag) AS max_mag, min(time) AS min_time, max(time) AS max_time
FROM quake_events WHERE mag_type IN ('Md', 'mb_lg')
"""
TABLE_PREVIEW_SQL = "SELECT * FROM quake_events ORDER BY event_id, updated LIMIT 20"
FACET_PROFILE_SQL = """
SELECT 'event_id' AS column_name, event_id AS value, count(*) AS n FROM quake_events GROUP BY 2
UNION ALL SELECT 'mag_type', mag_type, count(*) FROM quake_events GROUP BY 2
UNION ALL SELECT 'net', net, count(*) FROM quake_events GROUP BY 2
UNION ALL SELECT 'place', place, count(*) FROM quake_events GROUP BY 2
UNION ALL SELECT 'type', type, count(*) FROM quake_events GROUP BY 2
UNION ALL SELECT 'status', status, count(*) FROM quake_events GROUP BY 2
UNION ALL SELECT 'reviewed', CAST(reviewed AS VARCHAR), count(*) FROM quake_events GROUP BY 2
UNION ALL SELECT 'waveform_digest', lower(hex(waveform_digest)), count(*) FROM quake_events GROUP BY 2
"""


def _quakes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, DATASET)


def facet_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship facet filter over the earthquake catalog."""
    return facet_filter(_quakes(spark, tables_dir), FLAGSHIP_SPEC)


def result_repartition_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship filter's rows held in exactly four partitions."""
    result, _columns = result_repartition(_quakes(spark, tables_dir), FLAGSHIP_SPEC, 4)
    return result


def filter_numeric_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with 2.0 <= rms <= 2.33, bounds given as text."""
    return facet_filter(_quakes(spark, tables_dir), NUMERIC_RANGE_SPEC)


def filter_date_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose origin time falls on a UTC day in May 2017."""
    return facet_filter(_quakes(spark, tables_dir), DATE_RANGE_SPEC)


def filter_timestamp_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose version time lies in an inclusive range; a bare date is midnight."""
    return facet_filter(_quakes(spark, tables_dir), TIMESTAMP_RANGE_SPEC)


def filter_equals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose place equals one text exactly."""
    return facet_filter(_quakes(spark, tables_dir), EQUALS_SPEC)


def filter_in_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The demo request: magnitude scale exactly Md or mb_lg."""
    return facet_filter(_quakes(spark, tables_dir), DEMO_SPEC)


def filter_in_with_null_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose magnitude scale is ml or null."""
    return facet_filter(_quakes(spark, tables_dir), IN_WITH_NULL_SPEC)


def filter_boolean_equals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows an analyst reviewed."""
    return facet_filter(_quakes(spark, tables_dir), BOOLEAN_SPEC)


def facet_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct magnitude scales, null included."""
    return ops.facet_values(_quakes(spark, tables_dir), "mag_type")


def facet_value_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per place, null its own group."""
    return ops.facet_value_counts(_quakes(spark, tables_dir), "place")


def facet_bounds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounds of magnitude, origin time, catalog day, depth error and place."""
    return ops.facet_bounds(_quakes(spark, tables_dir), BOUNDS_COLUMNS)


def facet_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value counts of every value-list column in one pass."""
    return ops.facet_profile(_quakes(spark, tables_dir))


def facet_bounds_all_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounds of every range-facet column in one pass."""
    return ops.facet_bounds_all_columns(_quakes(spark, tables_dir))


def facet_drilldown_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Magnitude-scale counts among the rows the other flagship selections keep."""
    return ops.facet_drilldown_counts(_quakes(spark, tables_dir), DRILLDOWN_SPEC, "mag_type")


def filtered_bounds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Magnitude and time bounds over the demo selection."""
    return ops.filtered_bounds(_quakes(spark, tables_dir), DEMO_SPEC, ["mag", "time"])


def table_preview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 catalog rows by event and version time."""
    return ops.table_preview(_quakes(spark, tables_dir), ["event_id", "updated"], 20)


def facet_request_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each stored filter request can run against the earthquake catalog."""
    quakes = _quakes(spark, tables_dir)
    requests = read_table(spark, tables_dir, "facet_requests")
    return validate_requests(requests, DATASET, quakes.schema).select("request_id", "valid")


def facet_request_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many catalog rows each valid stored filter request selects."""
    return answer_requests(_quakes(spark, tables_dir), read_table(spark, tables_dir, "facet_requests"), DATASET)


def _bounds_all_columns_sql() -> str:
    parts = []
    for name, _dtype, family in QUAKE_COLUMNS:
        if family not in ("numeric", "timestamp", "date"):
            continue
        num = (f"CAST(min({name}) AS DOUBLE)", f"CAST(max({name}) AS DOUBLE)") if family == "numeric" else ("NULL", "NULL")
        ts = (f"min({name})", f"max({name})") if family == "timestamp" else ("NULL", "NULL")
        day = (f"min({name})", f"max({name})") if family == "date" else ("NULL", "NULL")
        parts.append(
            f"SELECT '{name}' AS column_name, '{family}' AS family, "
            f"CAST({num[0]} AS DOUBLE) AS min_num, CAST({num[1]} AS DOUBLE) AS max_num, "
            f"CAST({ts[0]} AS TIMESTAMPTZ) AS min_ts, CAST({ts[1]} AS TIMESTAMPTZ) AS max_ts, "
            f"CAST({day[0]} AS DATE) AS min_date, CAST({day[1]} AS DATE) AS max_date FROM quake_events"
        )
    return "\nUNION ALL\n".join(parts)


FACET_BOUNDS_ALL_COLUMNS_SQL = _bounds_all_columns_sql()


CURRENT_EVENTS_SQL = """
SELECT * FROM quake_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated DESC) = 1
"""


def current_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current catalog: each event's latest version, copies collapsed, so
    facet counts can count events rather than delivered versions."""
    return latest_row_per_key(_quakes(spark, tables_dir), "event_id", "updated")


def facet_request_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many valid stored requests filter on each column, by predicate form."""
    quakes = _quakes(spark, tables_dir)
    requests = read_table(spark, tables_dir, "facet_requests")
    return request_column_usage(validate_requests(requests, DATASET, quakes.schema))


FACET_TOP_VALUES_SQL = f"""
WITH p AS ({FACET_PROFILE_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC NULLS FIRST) AS rk FROM p)
SELECT column_name, CAST(rk AS INTEGER) AS rank, value, n FROM r WHERE rk <= 10
UNION ALL
SELECT column_name, CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), sum(n) FROM r WHERE rk > 10 GROUP BY column_name
"""


def facet_top_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent values of every value-list column, plus one row
    per column summing all other values, for menus on key-like columns."""
    return ops.facet_top_values(_quakes(spark, tables_dir), 10)
