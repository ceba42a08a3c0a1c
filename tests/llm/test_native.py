"""Operators made of DataFrame operations, against SQL and small tables with odd rows."""

import random
from collections import Counter

from pyspark.sql import functions as F

from facetry.llm import jobs, line_dedup
from facetry.llm.exact_dedup import exact_duplicates
from facetry.llm.line_dedup import dedup_lines
from facetry.llm.mixing import mix_plan, mix_sources
from facetry.llm.url_rules import judge_urls


def _same(df, relation):
    columns = relation.columns
    return Counter(tuple(r[c] for c in columns) for r in df.collect()) == Counter(relation.fetchall())


def test_jobs_match_sql(spark, odd, duck_odd):
    assert _same(jobs.exact_duplicates_job(spark, odd), duck_odd.sql(jobs.EXACT_DUPLICATES_SQL))
    assert _same(jobs.url_verdicts_job(spark, odd), duck_odd.sql(jobs.URL_VERDICTS_SQL))


def test_exact_duplicates_odd_rows(spark):
    rows = [(1, "a", 0), (2, "a", 0), (3, None, 0), (4, "", 0), (5, "b", 0), (5, "b", 0), (None, "a", 0), (None, "z", 0)]
    df = spark.createDataFrame(rows, "id long, text string, keep_id long")
    # With eight slots nearly every hash looks repeated; the result must not change.
    for slots in (8, 1 << 20):
        got = Counter((r.id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(df, "id", "text", slots).collect())
        assert got == Counter([
            (1, 2, 3, False), (2, 2, 3, True), (None, 2, 3, False), (3, 4, 2, False), (4, 4, 2, True),
            (5, 5, 2, True), (5, 5, 2, False), (None, None, 1, True),
        ])
    assert exact_duplicates(df.limit(0), "id", "text").count() == 0


def test_mixing_targets_and_copies(spark):
    rows = [(i, "w " * 10, "big") for i in range(900)] + [(1000 + i, "w " * 10, "small") for i in range(10)] + [(None, None, None), (5000, "", "void")]
    df = spark.createDataFrame(rows, "id long, text string, source string")
    plan = mix_plan(df, "id", "text", "source").collect()
    target = {r.row.source: r.target for r in plan}
    # 9,100 words are shared; "small" stops at three times its 100 words, "big" takes the rest.
    assert target == {"big": 8800.0, "small": 300.0, "void": 0.0, None: 0.0}
    assert all(r.copies == 3 for r in plan if r.row.source == "small")
    taken = sum(r.size * r.copies for r in plan if r.row.source == "big")
    assert abs(taken - 8800) < 400
    mixed = mix_sources(df, "id", "text", "source")
    assert mixed.columns == df.columns
    assert mixed.filter("source = 'small'").count() == 30
    assert mix_sources(df.limit(0), "id", "text", "source").count() == 0


def test_url_rules_nested_hosts(spark):
    rules = spark.createDataFrame(
        [("", "", "allow"), ("com", "/", "block"), ("a.com", "/x", "allow"), ("b.a.com", "/", "block"), (None, "/", "block"), ("a.com", "/x", "block")],
        "host string, path string, verdict string",
    )
    urls = ["http://a.com/x1", "http://b.a.com/", "HTTP://C.B.A.COM/y?q", "http://aa.com/x", "http://a.com", None, "no url", "x://com/", "http://z.org/x"]
    df = spark.createDataFrame(list(enumerate(urls)), "id int, url string")
    got = {r.id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(df, "id", "url", rules).collect()}
    assert got == {
        0: ("a.com", "/x1", "a.com/x", "block"), 1: ("b.a.com", "/", "b.a.com/", "block"), 2: ("c.b.a.com", "/y", "b.a.com/", "block"),
        3: ("aa.com", "/x", "com/", "block"), 4: ("a.com", "", "", "allow"), 5: ("", "", "", "allow"), 6: ("", "", "", "allow"),
        7: ("com", "/", "com/", "block"), 8: ("z.org", "/x", "", "allow"),
    }
    assert judge_urls(df, "id", "url", rules.limit(0)).filter("rule IS NULL AND verdict = 'allow'").count() == len(urls)


def test_lines_alike_stay_once(spark):
    long = "the quick brown fox jumps over the lazy dog while the band plays on and on until the morning comes"
    rows = [(2, f"{long}!\nown line of the second text\n\nabc"), (1, f"first\n{long}"), (3, "abc\nabd"), (4, None), (5, ""), (None, "first")]
    df = spark.createDataFrame(rows, "id long, text string")
    got = {r.id: (r.text, r.n_lines, r.n_dropped) for r in dedup_lines(df, "id", "text").collect()}
    assert got == {
        None: ("first", 1, 0), 1: (long, 2, 1), 2: ("own line of the second text\n\nabc", 4, 1), 3: ("abd", 2, 1), 4: (None, 0, 0), 5: ("", 1, 0),
    }


def test_short_lines_alike_meet(spark):
    pick = random.Random(11)
    # Consonants alone, 14 to 19 characters; in the copy the last one differs.
    lines = ["".join(pick.choices("bcdfghjklmnpqrstvwxz", k=pick.randint(14, 19))) for _ in range(200)]
    df = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(line[:-1] + "!" for line in lines))], "id long, text string")
    assert {r.id: r.n_dropped for r in dedup_lines(df, "id", "text").collect()} == {1: 0, 2: 200}


def test_all_lines_of_a_bucket_meet(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_bands", lambda shingles: F.array(F.lit(0).cast("long")))
    pick = random.Random(12)
    lines = ["".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=30)) for _ in range(12)]
    df = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(line + "!" for line in lines))], "id long, text string")
    assert {r.id: r.n_dropped for r in dedup_lines(df, "id", "text").collect()} == {1: 0, 2: 12}
