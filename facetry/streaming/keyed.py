"""Streaming insert-if-absent into a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from facetry.plans.keyed_load import KeyedAppend
from facetry.streaming.runner import run_available


def stream_insert_if_absent(
    spark: SparkSession,
    candidates: DataFrame,
    target_table: str,
    key: str,
    order_by: str,
    columns: Sequence[str],
    work_dir: str,
    checkpoint: str,
    rename: dict[str, str] | None = None,
) -> None:
    """Insert each micro-batch of candidates with insert-if-absent rules;
    keys appended by earlier batches count as present.

    Each batch runs a ``KeyedAppend`` in its own folder named by batch id, so
    a batch replayed after a stop resumes its own staging and append rather
    than appending a key again.
    """
    base = work_dir.rstrip("/")

    def insert(batch: DataFrame, batch_id: int) -> None:
        KeyedAppend(spark, batch, target_table, key, order_by, columns, f"{base}/batch={batch_id}", rename).run()

    run_available(candidates, checkpoint, insert)
