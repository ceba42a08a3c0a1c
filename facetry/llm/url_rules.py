"""URL allow and block rules by a sort-merge range join.

A host is turned into a key of reversed labels (``www.example.com`` becomes
``com.example.www.``), so a rule's host and all its subdomains form one interval
of keys. The starts and ends of all rule hosts are sorted together with the
URLs. Sweeping over that order, the last start or end seen carries the stack of
nested rules active at a URL; among these the longest whose path fits wins.

The order is cut into ranges over the cluster. Each range is swept by itself and
takes over the stack that was active at the end of the ranges before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facetry.session import shared_dir

_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_STACK = "array<struct<host:string,path:string,verdict:string>>"


def url_host(url: Column) -> Column:
    """The text after the first ``://`` up to ``/``, ``?``, ``#`` or the end,
    with A-Z in lower case; empty without ``://`` or for null."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _ASCII_UPPER, _ASCII_UPPER.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _host_key(host: Column) -> Column:
    return F.when(host == "", F.lit("")).otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


def _rule_events(rules: DataFrame) -> DataFrame:
    """Start and end of every rule host's interval with the stack active from there on."""
    hosts = (
        rules.select("host", F.coalesce("path", F.lit("")).alias("path"), "verdict")
        .filter("host IS NOT NULL AND verdict IS NOT NULL")
        .groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
        .groupBy("host").agg(F.collect_list(F.struct("host", "path", "verdict")).alias("own"))
        .withColumn("key", _host_key(F.col("host")))
    )
    # A host's enclosing hosts are its suffixes; the empty host encloses all.
    labels = F.split("host", r"\.")
    above = F.when(F.col("host") == "", F.expr("cast(array() as array<string>)")).otherwise(
        F.concat(
            F.array(F.lit("")),
            F.when(F.size(labels) > 1, F.transform(F.sequence(F.lit(2), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")))
            .otherwise(F.expr("cast(array() as array<string>)")),
        )
    )
    outer = (
        hosts.select(F.col("host").alias("inner"), F.explode(above).alias("host"))
        .join(hosts.select("host", "own"), "host")
        .groupBy("inner").agg(F.flatten(F.collect_list("own")).alias("outer"))
    )
    nested = hosts.join(outer, hosts["host"] == outer["inner"], "left").select(
        "key", "own", F.coalesce("outer", F.expr(f"cast(array() as {_STACK})")).alias("outer")
    )
    starts = nested.select("key", F.concat("own", "outer").cast(_STACK).alias("stack"))
    # '/' follows '.', so this is the first key after all subdomains.
    ends = nested.filter("key != ''").select(
        F.expr("concat(substring(key, 1, length(key) - 1), '/')").alias("key"), F.col("outer").cast(_STACK).alias("stack")
    )
    return starts.unionByName(ends)


def judge_urls(urls: DataFrame, id_col: str, url_col: str, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """One row per row of ``urls``: ``id_col``, host, path, rule, verdict.

    ``rules`` has the columns host, path and verdict ("allow" or "block"). A rule
    fits its host and all subdomains if the URL's path starts with its path. Of
    the rules that fit, the one with the most characters in host and path wins,
    then the one with the longer host. If the same rule is given with both
    verdicts, it blocks. Rules with a null host or verdict are ignored; a null
    path is an empty one. URLs that no rule fits get ``otherwise`` and a null
    rule. Null URLs have an empty host and path, which only a rule for the empty
    host can fit. Null and repeated ids are kept as they are, extra columns of
    both tables are ignored, and an empty table of URLs gives an empty result.
    """
    shared_dir(urls.sparkSession)
    url = F.col(f"`{url_col}`").cast("string")
    points = urls.select(F.col(f"`{id_col}`").alias("id"), url_host(url).alias("host"), url_path(url).alias("path")).select(
        _host_key(F.col("host")).alias("key"), F.lit(1).alias("kind"), F.xxhash64("id", "path").alias("tie"),
        F.struct("id", "host", "path").alias("point"), F.lit(None).cast(_STACK).alias("stack"),
    )
    events = _rule_events(rules).select(
        "key", F.lit(0).alias("kind"), F.lit(0).cast("long").alias("tie"),
        F.lit(None).cast(points.schema["point"].dataType).alias("point"), "stack",
    )
    # The cut into ranges is written down: it must be the same for both uses below.
    # Ties are part of the order, so one host's URLs can fill many ranges.
    order = ["key", "kind", "tie"]
    ranges = points.unionByName(events).repartitionByRange(*order).withColumn("range", F.spark_partition_id()).checkpoint()

    ends = (
        ranges.filter("stack IS NOT NULL").groupBy("range").agg(F.max_by("stack", "key").alias("last"))
        .unionByName(ranges.select("range", F.lit(None).cast(_STACK).alias("last")).distinct())
        .groupBy("range").agg(F.first("last", ignorenulls=True).alias("last"))
    )
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("range", F.last("last", ignorenulls=True).over(earlier).alias("carried"))

    sweep = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = (
        ranges.withColumn("seen", F.last("stack", ignorenulls=True).over(sweep))
        .filter("point IS NOT NULL").join(carried, "range")
        .select("point.*", F.coalesce("seen", "carried").alias("active"))
    )
    fitting = F.filter("active", lambda r: F.startswith(F.col("path"), r["path"]))
    best = F.array_max(F.transform(fitting, lambda r: F.struct(
        (F.length(r["host"]) + F.length(r["path"])).alias("length"), F.length(r["host"]).alias("host_length"),
        F.concat(r["host"], r["path"]).alias("rule"), r["verdict"].alias("verdict"),
    )))
    return swept.withColumn("best", best).select(
        F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"),
    )
