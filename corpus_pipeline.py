"""The corpus pipeline: from raw documents to token files for training.

Each stage takes the documents that its predecessor kept and is written down
before the next one reads them, so that a lost executor or a restart costs one
stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetry.jobs.common import read_table
from facetry.llm.decontaminate import drop_contaminated
from facetry.llm.language_id import keep_identified, train
from facetry.llm.mixing import mix_sources
from facetry.llm.ngram_join import keep_one_of_similar
from facetry.llm.token_files import read_token_files, write_token_files
from facetry.session import new_run_dir


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    model = train(docs, "doc_id", "text", "lang", os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return keep_identified(docs, "text", model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_similar(docs, "doc_id", "text")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return drop_contaminated(docs, "text", read_table(spark, sf_dir, "benchmark"), "item_id", "text")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents so that sources have their target weights."""
    return mix_sources(docs, "doc_id", "text", "source")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files; one row per document with its place in them."""
    folder = new_run_dir(spark, "tokens")
    write_token_files(docs, "doc_id", "text", folder, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(spark, folder).select(F.col("id").alias("doc_id"), "start", "n_tokens", "ids_crc32", F.lit(folder).alias("folder"))


STAGES = [
    ("language", identify_language),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
    ("token_files", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns the index of the token files."""
    folder = new_run_dir(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
