"""Corpus jobs over the tables ``documents``, ``pages`` and ``benchmark``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetry.jobs.common import read_table
from facetry.llm.decontaminate import benchmark_passages
from facetry.llm.exact_dedup import exact_duplicates
from facetry.llm.language_id import held_out, predict, train
from facetry.llm.line_dedup import dedup_lines
from facetry.llm.lm_score import score_texts
from facetry.llm.mixing import mix_plan
from facetry.llm.ngram_join import similar_documents
from facetry.llm.quality_rules import judge_quality
from facetry.llm.token_alignment import align_tokens, score_links
from facetry.llm.token_files import read_token_files, write_token_files
from facetry.llm.url_rules import judge_urls
from facetry.llm.warc import read_archive, write_archive
from facetry.session import new_run_dir

# What is crawled: English and most other pages, without some sections.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
URL_VERDICTS_SQL = r"""
WITH parts AS (
  SELECT page_id, coalesce(translate(regexp_extract(url, '^.*?://([^/?#]*)', 1, 's'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS host,
         coalesce(regexp_extract(url, '^.*?://[^/?#]*([^?#]*)', 1, 's'), '') AS path
  FROM pages),
rules(rule_host, rule_path, verdict) AS (
  VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
         ('net', '/es/', 'block'), ('net', '/fr/', 'block')),
fits AS (
  SELECT page_id, arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule,
         arg_max(verdict, length(rule_host || rule_path)) AS verdict
  FROM parts JOIN rules ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
  GROUP BY page_id)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict FROM parts LEFT JOIN fits USING (page_id)
"""
ARCHIVED_PAGES_SQL = """
SELECT page_id, octet_length(encode(coalesce(html, ''))) AS payload_bytes,
       CASE WHEN page_id = max(page_id) OVER same THEN 'response' ELSE 'revisit' END AS record_type,
       CASE WHEN page_id < max(page_id) OVER same THEN max(page_id) OVER same END AS refers_to
FROM pages WINDOW same AS (PARTITION BY coalesce(html, ''))
"""


def token_files_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as binary token files and read their index and checksums back."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = new_run_dir(spark, "tokens")
    write_token_files(read_table(spark, tables_dir, "documents"), "doc_id", "text", folder, tokenizer)
    return read_token_files(spark, folder).withColumnRenamed("id", "doc_id")


def web_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC records and read the archive back."""
    folder = new_run_dir(spark, "archive")
    write_archive(read_table(spark, tables_dir, "pages"), "page_id", "url", "html", folder)
    return read_archive(spark, folder).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    plan = mix_plan(read_table(spark, tables_dir, "documents"), "doc_id", "text", "source")
    return plan.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def url_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which crawled pages the URL rules allow."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, tables_dir, "pages"), "page_id", "url", rules)


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of identical texts."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"), "doc_id", "text")


def benchmark_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark passages that documents hold."""
    benchmark = read_table(spark, tables_dir, "benchmark")
    return benchmark_passages(read_table(spark, tables_dir, "documents"), "doc_id", "text", benchmark, "item_id", "text")


def language_id_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, tables_dir, "documents")
    testing = held_out(F.col("doc_id"), 4, 2)
    model = train(docs.filter(~testing), "doc_id", "text", "lang", vocabulary)
    found = predict(docs.select("doc_id", "text"), "text", model)
    return found.select("row.doc_id", "lang_pred", "score").select("doc_id", testing.alias("held_out"), "lang_pred", "score")


def similar_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies of each other."""
    return similar_documents(read_table(spark, tables_dir, "documents"), "doc_id", "text")


def language_model_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is to a model learned from nine tenths of them."""
    docs = read_table(spark, tables_dir, "documents")
    return score_texts(docs, "doc_id", "text", held_out(F.col("doc_id"), 10, 0))


def line_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without lines that occur, alike, earlier in the corpus."""
    return dedup_lines(read_table(spark, tables_dir, "documents"), "doc_id", "text")


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents the quality rules keep, with counts behind the rules."""
    judged = judge_quality(read_table(spark, tables_dir, "documents"), "text")
    n = lambda name: F.col(f"measures.{name}")
    too_poor = (n("n_words") < 50) | (100 * n("n_repeat_words") > 50 * n("n_words"))
    return judged.select(
        "row.doc_id", *[n(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        too_poor.alias("base_failed"), (F.col("kept") & ~too_poor).alias("kept"), "broken",
    )


def token_alignment_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How two tokenizers' tokens line up in each document, and how common its linked pairs are."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = align_tokens(read_table(spark, tables_dir, "documents"), "doc_id", "text", *paths)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return score_links(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
