"""Fuzzy deduplication of lines with MinHash, in DataFrame operations alone.

A line's signature are the smallest hashes of its character shingles. Lines that
have three neighbouring hashes of it in common become candidates; whether they
are alike is decided by the exact Jaccard similarity of all their shingles.
Linked lines form components, found by a distributed union-find, and of each
component only the first line in the corpus is kept.

Within a bucket of equal hashes every line is first compared with the bucket's
lowest and highest line. Lines that this already puts in one component need no
further look, so a large group of near copies costs two comparisons a line. Only
lines outside their bucket's largest component are then compared with the rest.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetry.llm.components import components
from facetry.llm.skew import join_spread, join_spread_hot
from facetry.operators.joins import join_lookup
from facetry.session import new_run_dir

SHINGLE = 8
SIMILARITY = 0.75
_SIGNATURE, _ROWS = 12, 3
# Similar lines with no more shingles than this may have no three neighbouring hashes in common, but always two.
_FEW = 8


def _once(value: Column, function: Callable[[Column], Column]) -> Column:
    """``function`` of a value that is worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), function), F.lit(0))


def _shingles(line: Column) -> Column:
    """Hashes of the line's distinct shingles."""
    # In UTF-32 a character is four bytes, so that each shingle is found without reading the line from its start.
    width = 4 * SHINGLE
    hashes = lambda data: F.when(F.octet_length(data) >= width, F.transform(
        F.sequence(F.lit(1), F.greatest(F.octet_length(data) - width + 1, F.lit(1)), F.lit(4)), lambda at: F.xxhash64(F.substring(data, at, F.lit(width)))
    )).otherwise(F.array().cast("array<bigint>"))
    return F.array_distinct(_once(F.encode(line, "UTF-32"), hashes))


def _bands(shingles: Column) -> Column:
    """Keys of which two similar lines are likely to share one; with up to 12 shingles each they always do."""
    runs = lambda signature, rows: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(signature) - rows, F.lit(0))), lambda i: F.xxhash64(F.slice(signature, i + 1, F.lit(rows)))
    )
    keys = lambda signature: (
        F.when(F.size(signature) == 0, F.array().cast("array<bigint>"))
        .when(F.size(signature) <= _FEW, F.array_union(runs(signature, _ROWS - 1), runs(signature, _ROWS))).otherwise(runs(signature, _ROWS))
    )
    return F.array_distinct(_once(F.slice(F.sort_array(shingles), 1, _SIGNATURE), keys))


def _lines(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every line that isn't blank: its document, place and hash."""
    text = F.col(f"`{text_col}`").cast("string")
    # The hash of the whole text comes before the lines are taken apart, or each line would work it out again.
    docs = df.select(F.col(f"`{id_col}`").alias("id"), F.xxhash64(F.col(f"`{id_col}`"), text).alias("ref"), text.alias("text"))
    rows = docs.select("id", "ref", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    return rows.withColumn("line", F.lower(F.trim("line"))).filter("line != ''").withColumn("h", F.xxhash64("line"))


def _alike(distinct: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs whose lines reach the similarity."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("h")).distinct()
    texts = join_lookup(distinct.select("h", "line"), wanted, "h", F.lit(16), "left_semi")
    side = lambda x: texts.select(F.col("h").alias(x), F.col("line").alias(f"line_{x}"))
    both = join_spread_hot(pairs.join(side("a"), "a"), pairs, side("b"), "b", "a")
    # Within the functions below, sets and sizes are worked out once a pair; in plain columns the filter would repeat them.
    sets = F.array(F.struct(*(_shingles(F.col(f"line_{x}")).alias(x) for x in "ab")))
    sizes = F.transform(sets, lambda s: F.struct(
        F.size(F.array_intersect(s["a"], s["b"])).alias("shared"), (F.size(s["a"]) + F.size(s["b"])).alias("total")
    ))
    enough = lambda n: (n["shared"] > 0) & (n["shared"] >= SIMILARITY * (n["total"] - n["shared"]))
    return both.filter(F.exists(sizes, enough)).select("a", "b")


def _remaining(members: DataFrame, grouped: DataFrame, folder: str) -> DataFrame:
    """The pairs (a, b) of lines that share a bucket but no component yet."""
    members.join(grouped, F.col("h") == F.col("node"), "left").select("band", "h", F.coalesce("root", "h").alias("root")).write.parquet(f"{folder}/placed")
    placed = members.sparkSession.read.parquet(f"{folder}/placed")
    largest = (
        placed.groupBy("band", "root").agg(F.count(F.lit(1)).alias("n")).groupBy("band")
        .agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.count(F.lit(1)).alias("groups")).filter("groups > 1").drop("groups")
    )
    outside = join_spread(placed, largest, ["band"], "h").filter("root != main")
    rest = placed.select("band", F.col("h").alias("other"), F.col("root").alias("other_root"))
    return (
        join_spread(rest, outside, ["band"], "other").filter("root != other_root AND (other_root = main OR h < other)")
        .select(F.greatest("h", "other").alias("a"), F.least("h", "other").alias("b")).distinct()
    )


def dedup_lines(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per row of ``df``: ``id_col``, text without repeated lines, n_lines, n_dropped.

    Lines are alike when 75 % of their distinct 8-character shingles are shared,
    ignoring case and outer spaces; shorter lines only when equal. Of each group of
    alike lines the first stays, by id and place, null ids first. Blank lines always
    stay. A null text stays null and has no lines; a text may become empty. Rows
    equal in id and text are treated as one and come out alike. Extra columns are
    ignored; an empty table gives an empty result.
    """
    spark = df.sparkSession
    folder = new_run_dir(spark, "line_dedup")
    lines = _lines(df, id_col, text_col)
    (
        lines.groupBy("h").agg(F.min(F.struct("id", "ref", "place")).alias("first"), F.count(F.lit(1)).alias("n"), F.min("line").alias("line"))
        .withColumn("bands", _bands(_shingles(F.col("line")))).write.parquet(f"{folder}/distinct")
    )
    distinct = spark.read.parquet(f"{folder}/distinct")

    banded = distinct.select("h", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("h").alias("low"), F.max("h").alias("high")).filter("low != high")
    buckets.write.parquet(f"{folder}/buckets")
    buckets = spark.read.parquet(f"{folder}/buckets")
    join_lookup(banded, buckets, "band", F.lit(32)).write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    pairs = (
        members.select("h", F.explode(F.array("low", "high")).alias("other")).filter("h != other")
        .select(F.greatest("h", "other").alias("a"), F.least("h", "other").alias("b")).distinct()
    )
    pairs.write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    _alike(distinct, pairs).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    _remaining(members, components(links, "a", "b"), folder).join(pairs, ["a", "b"], "left_anti").write.parquet(f"{folder}/more_pairs")
    more_links = _alike(distinct, spark.read.parquet(f"{folder}/more_pairs"))
    grouped = components(links.unionByName(more_links), "a", "b")

    rooted = distinct.select("h", "first", "n").join(grouped, F.col("h") == F.col("node"), "left").filter("n > 1 OR root IS NOT NULL")
    rooted = rooted.select("h", "first", F.coalesce("root", "h").alias("root"))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("first"))
    join_spread(rooted.select("h", "root"), firsts, ["root"], "h").select("h", "first").write.parquet(f"{folder}/repeated")
    repeated = spark.read.parquet(f"{folder}/repeated")

    dropped = (
        join_lookup(lines.select("h", "ref", "place"), repeated, "h", F.lit(48))
        .filter((F.col("ref") != F.col("first.ref")) | (F.col("place") != F.col("first.place")))
        .groupBy("ref").agg(F.sort_array(F.collect_set("place")).alias("places"))
    )
    dropped.write.parquet(f"{folder}/dropped")
    dropped = spark.read.parquet(f"{folder}/dropped")
    text = F.col(f"`{text_col}`").cast("string")
    rows = df.select(F.col(f"`{id_col}`").alias("id"), text.alias("text"), F.xxhash64(F.col(f"`{id_col}`"), text).alias("ref"))
    joined = join_lookup(rows, dropped, "ref", F.size("places") * 4 + 32, "left").withColumn("lines", F.split("text", "\n"))
    # The runs of lines between the dropped ones.
    joined = joined.withColumn("stops", F.concat(F.array(F.lit(-1)), F.col("places"), F.array(F.size("lines"))))
    runs = F.transform(F.sequence(F.lit(1), F.size("places") + 1), lambda i: F.slice(
        F.col("lines"), F.get("stops", i - 1) + 2, F.get("stops", i) - F.get("stops", i - 1) - 1
    ))
    return joined.select(
        F.col("id").alias(id_col), F.when(F.col("places").isNull(), F.col("text")).otherwise(F.array_join(F.flatten(runs), "\n")).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size("lines")).alias("n_lines"), F.when(F.col("places").isNull(), 0).otherwise(F.size("places")).alias("n_dropped"),
    )
