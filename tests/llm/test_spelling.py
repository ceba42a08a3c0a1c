"""Spelling variants against a comparison of all words with all."""

import random
from collections import Counter

from facetry.llm import spelling
from facetry.llm.spelling import spelling_variants, word_runs


def _near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _brute(words, min_length, min_count, ratio):
    n = {w: c for w, c in Counter(words).items() if w and len(w) >= min_length and c >= min_count and " " not in w}
    near = {w: sorted((v for v in n if _near(w, v)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: near[w][0] if near[w] and n[near[w][0]] >= ratio * n[w] else None for w in n}
    found = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        found.add((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return found


def _words(seed):
    """Made-up words of few letters, so that many are near each other, used unevenly."""
    pick = random.Random(seed)
    distinct = {"".join(pick.choices("aabé", k=pick.randint(3, 7))) for _ in range(250)}
    return [w for w in sorted(distinct) for _ in range(int(3 ** pick.uniform(0, 6)))] + [None, "", "a b", "a b", "bbbbbbbb"]


def test_variants_equal_brute_force(spark, monkeypatch):
    words = _words(1)
    df = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    expected = _brute(words, 4, 2, 3)
    assert {tuple(r) for r in spelling_variants(df, "word", 4, 2, 3).collect()} == expected
    assert any(root not in (word, form) for word, form, root, *_ in expected)
    # Long words are filed under hashes; the result must not depend on where that begins.
    monkeypatch.setattr(spelling, "_SPELLED_OUT", 5)
    short, long = (spelling._filed(spark.createDataFrame([(1, w, 1)], "id long, word string, n long")).count() for w in ("abab", "ababab"))
    assert (short, long) == (9, 13)


def test_very_long_and_no_words(spark):
    long = "ab" * 20_000
    words = [long, long, long[:-1] + "c", long[:-1] + "c", long[1:], long[1:], "a" * 64, "a" * 64, "a" * 65, "a" * 65, "a" * 63, "a" * 63]
    df = spark.createDataFrame([(w,) for w in words], "word string")
    got = {r.word: r.n_near for r in spelling_variants(df, "word").collect()}
    assert got == {long: 2, long[:-1] + "c": 1, long[1:]: 1, "a" * 63: 1, "a" * 64: 2, "a" * 65: 1}
    assert spelling_variants(df.limit(0), "word").count() == 0


def test_word_runs(spark):
    df = spark.createDataFrame([(1, "Straßen-ÄBCDEFG x1234567 abcdefghi"), (2, None), (None, "short")], "id int, text string")
    assert [tuple(r) for r in word_runs(df, "id", "text").collect()] == [(1, "straßen"), (1, "Äbcdefg"), (1, "abcdefghi")]
