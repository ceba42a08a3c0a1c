"""Quality rules over texts: a table of thresholds compiled into one projection.

A rule names a measure of the text and the range it has to lie in. All measures
and all rules become columns of a single projection made of built-in functions,
so documents are judged where they are read and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = [
    "the", "be", "to", "of", "and", "that", "have", "with", "in", "is", "it", "for",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "nicht", "des", "auf",
    "le", "la", "les", "de", "et", "un", "une", "du", "que", "est", "pour", "en",
    "el", "los", "las", "y", "del", "por", "con", "se", "no", "una", "su", "para",
]

# (measure, lowest, highest); None leaves a side open.
THRESHOLDS = [
    ("n_words", 50, 100_000),
    ("mean_word_length", 3, 10),
    ("symbols_per_word", None, 0.1),
    ("stop_word_share", 0.06, None),
    ("letter_word_share", 0.8, None),
    ("capital_share", None, 0.5),
    ("repeated_word_share", None, 0.5),
    ("duplicate_line_share", None, 0.5),
    ("bullet_line_share", None, 0.9),
    ("ellipsis_line_share", None, 0.3),
]


def _count(text: Column, others: str) -> Column:
    """Characters of ``text`` that the pattern ``others`` doesn't take away."""
    return F.length(F.regexp_replace(text, others, "")).cast("long")


def _repeated_words(words: Column) -> Column:
    """How many words lie in a run of three words that occurs again in ``words``."""
    after = lambda n: F.slice(words, F.lit(n + 1), F.size(words))
    # Words hold no spaces, so joined runs are equal only if their words are.
    runs = F.zip_with(
        F.zip_with(words, after(1), lambda a, b: F.concat(a, F.lit(" "), b)), after(2), lambda ab, c: F.concat(ab, F.lit(" "), c)
    )
    placed = F.sort_array(F.filter(F.transform(runs, lambda run, at: F.struct(run.alias("run"), at.alias("at"))), lambda x: x["run"].isNotNull()))
    # ``transform`` over one value binds it to a name, so that it is worked out once.
    twice = F.transform(
        F.array(placed),
        lambda own: F.filter(
            F.zip_with(own, F.slice(own, F.lit(2), F.size(own)), lambda x, y: F.when(x["run"] == y["run"], F.array(x["at"], y["at"]))),
            lambda pair: pair.isNotNull(),
        ),
    )[0]
    starts = F.sort_array(F.array_distinct(F.flatten(twice)))
    return F.transform(
        F.array(starts),
        lambda own: F.aggregate(
            F.zip_with(own, F.slice(own, F.lit(2), F.size(own)), lambda x, y: F.least(F.lit(3), F.coalesce(y - x, F.lit(3)))),
            F.lit(0).cast("long"), lambda total, n: total + n,
        ),
    )[0]


def measure_texts(df: DataFrame, text_col: str, stop_words: Iterable[str] = tuple(STOP_WORDS)) -> DataFrame:
    """``row`` (all columns of ``df``) and ``measures`` of its text.

    A null text counts as the empty text, all measures of which are 0. Words are
    parted by ASCII white space; a line counts if it holds a word.
    """
    spaces = r"[\x20\x09-\x0D]+"
    text, words, lines = F.col("text"), F.col("words"), F.col("lines")
    split = df.select(F.struct("*").alias("row"), F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text")).select(
        "row", "text", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
    )
    stops = sorted(set(stop_words))
    counts = {
        "n_words": F.size(words).cast("long"),
        "word_chars": _count(text, spaces),
        "n_symbols": _count(text, "[^#*$%&|<>]+"),
        "n_letters": _count(text, r"[^\p{L}]+"),
        "n_capitals": _count(text, r"[^\p{Lu}]+"),
        "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(stops))).cast("long"),
        "n_letter_words": F.size(F.filter(words, lambda w: w.rlike(r"\p{L}"))).cast("long"),
        "n_repeat_words": _repeated_words(words),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_bullet_lines": F.size(F.filter(lines, lambda line: line.rlike(r"\A\s*[-*•]"))).cast("long"),
        "n_ellipsis_lines": F.size(F.filter(lines, lambda line: line.rlike(r"(\.\.\.|…)\s*\z"))).cast("long"),
    }
    counted = split.select("row", F.struct(*[c.alias(n) for n, c in counts.items()]).alias("n"))
    share = lambda part, whole: F.col(f"n.{part}") / F.greatest(F.col(f"n.{whole}"), F.lit(1))
    shares = {
        "mean_word_length": share("word_chars", "n_words"),
        "symbols_per_word": share("n_symbols", "n_words"),
        "stop_word_share": share("n_stop_words", "n_words"),
        "letter_word_share": share("n_letter_words", "n_words"),
        "capital_share": share("n_capitals", "n_letters"),
        "repeated_word_share": share("n_repeat_words", "n_words"),
        "duplicate_line_share": share("n_dup_lines", "n_lines"),
        "bullet_line_share": share("n_bullet_lines", "n_lines"),
        "ellipsis_line_share": share("n_ellipsis_lines", "n_lines"),
    }
    return counted.select("row", F.struct("n.*", *[c.alias(n) for n, c in shares.items()]).alias("measures"))


def judge_quality(
    df: DataFrame, text_col: str, thresholds: Iterable[tuple[str, float | None, float | None]] = tuple(THRESHOLDS),
    stop_words: Iterable[str] = tuple(STOP_WORDS),
) -> DataFrame:
    """``row``, ``measures``, ``broken`` (measures out of range, in the table's order) and ``kept``.

    ``thresholds`` are (measure, lowest, highest), both bounds inclusive, null for
    none; any measure of ``measure_texts`` can be named. A text is kept if it
    breaks no rule. One row comes back for each row of ``df``, repeated ones
    too; its columns can have any names. An empty table gives an empty result.
    """
    measured = measure_texts(df, text_col, stop_words)
    broken = []
    for name, low, high in thresholds:
        value = F.col(f"measures.{name}")
        sides = [value < F.lit(low)] * (low is not None) + [value > F.lit(high)] * (high is not None)
        if sides:
            broken.append(F.when(reduce(Column.__or__, sides), F.lit(name)))
    found = F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")
    return measured.select("row", "measures", found.alias("broken")).select("*", (F.size("broken") == 0).alias("kept"))
