"""Tokens, word counts and character counts on small built lines."""

from facetry.operators import text as ops


def lines(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id bigint, line string")


def test_char_counts_use_distinct_frequent_words(spark):
    df = lines(spark, ["aa b aa", "b  cab Aa", "aa"])
    words = {r.word: r.n for r in ops.word_count(df, "line").collect()}
    assert words == {"aa": 3, "b": 2, "cab": 1, "Aa": 1}
    chars = {r.ch: r.n for r in ops.char_count(df, "line", 2).collect()}
    assert chars == {"a": 2, "b": 1}


def test_separators_are_space_cr_lf_only(spark):
    df = lines(spark, [" x\ty  z \r", "", "   ", "a\nb"])
    toks = [(r.line_id, r.position, r.word) for r in ops.tokenize(df, "line", ["line_id"]).orderBy("line_id", "position").collect()]
    assert toks == [(0, 0, "x\ty"), (0, 1, "z"), (3, 0, "a"), (3, 1, "b")]


def test_code_points_outside_bmp_stay_whole(spark):
    words = spark.createDataFrame([("a😀a",), ("Ω",)], "word string")
    rows = sorted((r.word, r.position, r.ch) for r in ops.explode_chars(words).collect())
    assert rows == [("a😀a", 0, "a"), ("a😀a", 1, "😀"), ("a😀a", 2, "a"), ("Ω", 0, "Ω")]
    chars = {r.ch: r.n for r in ops.char_count_of_words(words).collect()}
    assert chars == {"a": 2, "😀": 1, "Ω": 1}


def test_case_and_punctuation_distinguish_words(spark):
    df = lines(spark, ["Wen wen wen, WEN wen"])
    assert {r.word: r.n for r in ops.word_count(df, "line").collect()} == {"Wen": 1, "wen": 2, "wen,": 1, "WEN": 1}


def test_counts_by_source(spark):
    df = spark.createDataFrame([("s1", "a b a"), ("s2", "a"), ("s1", "b")], "source string, line string")
    got = {(r.source, r.word): r.n for r in ops.word_count_by_source(df, "line", "source").collect()}
    assert got == {("s1", "a"): 2, ("s1", "b"): 2, ("s2", "a"): 1}
