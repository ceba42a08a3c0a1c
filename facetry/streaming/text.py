"""Streaming text counts: running word counts and frequent-word character counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetry.operators.text import char_count_of_words, word_count
from facetry.streaming.runner import run_available
from facetry.streaming.sinks import BATCH_COLUMN, BatchFolders, ChangeLog


def stream_word_count(lines: DataFrame, text_col: str, out: str, checkpoint: str) -> ChangeLog:
    """Running (word, n) over arriving lines; returns the change log."""
    log = ChangeLog(out)
    run_available(word_count(lines, text_col), checkpoint, log, "update")
    return log


class FrequentCharCounts:
    """Character counts over the distinct words whose running count has
    reached ``threshold``.

    Word counts are a streaming aggregate in update mode. For each micro-batch
    the words that reached the threshold and were not frequent in any earlier
    batch are logged once, with the character counts they add. The current
    counts are the sums of the logged increments, so they only rise, and only
    when a new word becomes frequent. A replayed batch recomputes the same
    words against the batches before it and overwrites its own log entries.
    """

    def __init__(self, spark: SparkSession, threshold: int, out: str):
        self.spark = spark
        self.threshold = threshold
        self.words = BatchFolders(f"{out.rstrip('/')}/words")
        self.chars = BatchFolders(f"{out.rstrip('/')}/chars")

    def __call__(self, updated: DataFrame, batch_id: int) -> None:
        reached = updated.filter(F.col("n") >= self.threshold).select("word")
        if self.words.has_batches(self.spark):
            before = self.words.read(self.spark).filter(F.col(BATCH_COLUMN) < batch_id).select("word")
            reached = reached.join(before, "word", "left_anti")
        self.words.write(reached, batch_id)
        new_words = self.spark.read.parquet(self.words.batch_path(batch_id))
        self.chars.write(char_count_of_words(new_words), batch_id)

    def current(self) -> DataFrame:
        """(ch, n): the character counts as of the last committed batch."""
        return (
            self.chars.read(self.spark, "ch string, n bigint")
            .groupBy("ch")
            .agg(F.sum("n").cast("bigint").alias("n"))
        )


def stream_char_count(
    spark: SparkSession, lines: DataFrame, text_col: str, threshold: int, out: str, checkpoint: str
) -> FrequentCharCounts:
    """Keep frequent-word character counts up to date over a stream of lines."""
    sink = FrequentCharCounts(spark, threshold, out)
    run_available(word_count(lines, text_col), checkpoint, sink, "update")
    return sink
