"""Quality rules against a plain count of the same measures."""

import random
import re

from pyspark.sql import functions as F

from facetry.llm.quality_rules import judge_quality

WORD = r"[^\x20\x09-\x0D]+"


def _measured(text):
    words, lines, seen = re.findall(WORD, text or ""), [x for x in (text or "").split("\n") if re.search(WORD, x)], {}
    for i in range(len(words) - 2):
        seen.setdefault(tuple(words[i : i + 3]), []).append(i)
    repeated = {i + k for places in seen.values() if len(places) > 1 for i in places for k in range(3)}
    symbols = sum((text or "").count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), len(lines)


def test_measures_equal_plain_counts(spark):
    pick = random.Random(5)
    parts = ["a", "b", "the", "é#", "\U0001f600", "|", " ", " ", "\n", "\n\n", "\t", "\x0b", " ", "- x", "..."]
    texts = [" ".join(pick.choices(parts, k=pick.randint(0, 60))) for _ in range(300)] + [None, "", " \n ", "a a a a", "x " * 50_000, "y" * 300_000]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string").withColumn("measures", F.lit(1)).withColumn("words", F.lit("w"))
    got = {r.row.id: r.measures for r in judge_quality(df, "text").collect()}
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
    for key, text in enumerate(texts):
        assert tuple(got[key][n] for n in names) == _measured(text), text


def test_thresholds_are_a_table(spark):
    prose = "The cat and the dog went to the river for a drink that day. " * 3
    rows = [(1, prose + "It was cold."), (2, "A | B | C | D"), (3, None), (4, "OH NO!! " * 3), (1, prose + "It was cold.")]
    df = spark.createDataFrame(rows, "id int, text string")
    table = spark.createDataFrame([("n_words", 4.0, None), ("symbols_per_word", None, 0.1), ("capital_share", None, 0.5), ("n_lines", None, None)], "m string, low double, high double")
    got = sorted((r.row.id, r.broken, r.kept) for r in judge_quality(df, "text", table.collect()).collect())
    assert got == [(1, [], True), (1, [], True), (2, ["symbols_per_word", "capital_share"], False), (3, ["n_words"], False), (4, ["capital_share"], False)]
    assert judge_quality(df, "text", []).filter("kept").count() == 5
    assert judge_quality(df.limit(0), "text").count() == 0
