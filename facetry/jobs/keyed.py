"""Account-table jobs: key lookups, insert-if-absent and duplicate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetry.jobs.common import read_table
from facetry.operators import keyed as ops
from facetry.plans.keyed_load import KeyedAppend
from facetry.session import new_database, new_run_dir
from facetry.sources.tables import save_table

KEY = "email_id"

KEY_EXISTS_SQL = """
SELECT s.seq, s.email_id, (s.email_id IS NOT NULL AND EXISTS (SELECT 1 FROM user_info u WHERE u.email_id = s.email_id)) AS key_exists
FROM (SELECT DISTINCT seq, email_id FROM signups) s
"""
NEW_ACCOUNTS_SQL = """
SELECT email_id, arg_min(payload, seq) AS payload, arg_min(submitted_at, seq) AS created_at
FROM signups
WHERE email_id IS NOT NULL AND email_id NOT IN (SELECT email_id FROM user_info WHERE email_id IS NOT NULL)
GROUP BY email_id
"""
INSERT_IF_ABSENT_RESUME_SQL = f"""
SELECT email_id, payload, created_at FROM user_info
UNION ALL
SELECT * FROM ({NEW_ACCOUNTS_SQL})
"""
TARGET_DUPLICATE_KEYS_SQL = "SELECT email_id, count(*) AS n FROM user_info GROUP BY email_id HAVING count(*) >= 2"


def key_exists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each sign-up, whether its key is already an account."""
    return ops.key_exists(
        read_table(spark, tables_dir, "signups"), read_table(spark, tables_dir, "user_info"), KEY, ["seq"]
    )


def target_duplicate_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account keys held by more than one row."""
    return ops.duplicate_keys(read_table(spark, tables_dir, "user_info"), KEY)


def _account_table(spark: SparkSession, tables_dir: str, label: str) -> str:
    """A writable copy of the account table in a fresh namespace."""
    db = new_database(spark, label)
    table = f"`{db}`.user_info"
    save_table(read_table(spark, tables_dir, "user_info"), table)
    return table


def _plan(spark: SparkSession, tables_dir: str, table: str, work_dir: str) -> KeyedAppend:
    return KeyedAppend(
        spark,
        read_table(spark, tables_dir, "signups"),
        table,
        key=KEY,
        order_by="seq",
        columns=["payload", "submitted_at"],
        work_dir=work_dir,
        rename={"submitted_at": "created_at"},
    )


def insert_if_absent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the sign-ups with new keys to the account table; return the
    appended rows. A second run over the updated table appends nothing."""
    table = _account_table(spark, tables_dir, "insert_if_absent")
    plan = _plan(spark, tables_dir, table, new_run_dir(spark, "insert_if_absent"))
    plan.run()
    rerun = _plan(spark, tables_dir, table, new_run_dir(spark, "insert_if_absent_rerun"))
    rerun.run()
    if rerun.staged().limit(1).count():
        raise AssertionError("a second insert-if-absent run must append nothing")
    return plan.staged()


def insert_if_absent_resume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert-if-absent stopped after each step and restarted until done;
    returns the final account table."""
    table = _account_table(spark, tables_dir, "insert_if_absent_resume")
    work = new_run_dir(spark, "insert_if_absent_resume")
    while not _plan(spark, tables_dir, table, work).run(max_steps=1):
        pass
    _plan(spark, tables_dir, table, work).run()
    return spark.table(table).select(KEY, "payload", "created_at")


def insert_if_absent_rows(candidates: DataFrame, target: DataFrame) -> DataFrame:
    """The rows insert-if-absent appends, as a lazy frame (no write)."""
    return ops.new_rows_by_key(candidates, target, KEY, "seq", ["payload", "submitted_at"]).select(
        KEY, "payload", F.col("submitted_at").alias("created_at")
    )
