"""The facet filter over deliveries of live rows, with a limit on lateness.

A stateless filter has no event-time state for a watermark to act on, so the
newest event time of each delivery is kept here as a table of one row per
delivery. A row is late if it is older, by more than the limit, than the newest
row of all deliveries before its own. State and results are written per
micro-batch under the batch's number: a batch that is replayed after a stop reads the
state its predecessor left and replaces what it had written itself.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from facetry.operators.filters import facet_filter
from facetry.operators.joins import join_lookup
from facetry.streaming.runner import run_available
from facetry.streaming.sinks import BatchFolders


class LateFilter:
    """Matching rows that arrived in time and, set aside, those that came too late; all under ``path``."""

    def __init__(self, path: str, spec: Any, delivery: str, event_time: str, limit: str = "2 days", time_zone: str = "UTC"):
        """``delivery`` numbers the deliveries in the order of their arrival; ``limit`` is an interval in SQL's words."""
        self.on_time, self.late, self.state = (BatchFolders(f"{path}/{name}") for name in ("on_time", "late", "state"))
        self.spec, self.delivery, self.event_time, self.limit, self.time_zone = spec, delivery, event_time, limit, time_zone

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = batch.groupBy(self.delivery).agg(F.max(self.event_time).alias("newest"))
        if batch_id and self.state.has_batches(spark):
            seen = seen.unionByName(spark.read.parquet(self.state.batch_path(batch_id - 1)))
        # A delivery may be spread over several batches.
        self.state.write(seen.groupBy(self.delivery).agg(F.max("newest").alias("newest")).coalesce(1), batch_id)

        before = Window.orderBy(self.delivery).rowsBetween(Window.unboundedPreceding, -1)
        limits = spark.read.parquet(self.state.batch_path(batch_id)).select(
            self.delivery, (F.max("newest").over(before) - F.expr(f"INTERVAL {self.limit}")).alias("_oldest")
        )
        matching = join_lookup(facet_filter(batch, self.spec, self.time_zone), limits, self.delivery, F.lit(32), "left").select(
            *batch.columns, F.coalesce(F.col(self.event_time) < F.col("_oldest"), F.lit(False)).alias("late")
        )
        matching.persist()
        try:
            self.on_time.write(matching.filter("NOT late"), batch_id)
            self.late.write(matching.filter("late"), batch_id)
        finally:
            matching.unpersist()


def stream_filter_late(stream: DataFrame, checkpoint: str, sink: LateFilter) -> DataFrame:
    """Filter everything available now; returns all matching rows so far, with ``late`` true for those set aside."""
    run_available(stream, checkpoint, sink)
    spark = stream.sparkSession
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in stream.schema)}, late boolean"
    return sink.on_time.rows(spark, schema).unionByName(sink.late.rows(spark, schema))
