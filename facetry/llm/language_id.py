"""Language identification with unigrams of subword pieces.

Each language has a probability for every piece of a fixed public vocabulary. A
word's probability is the sum over all ways to cut it into pieces, computed by
the forward algorithm; a text's is the product over its words. The pieces'
probabilities are fitted by expectation maximisation on labelled texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from facetry.operators.joins import join_lookup

# Texts per language that the model is fitted on, about.
TRAINING_TEXTS = 3000
UNKNOWN = "und"

_WORDS = re.compile(r"[^\W\d_]+")
_LONGEST_WORD, _LONGEST_PIECE = 24, 10
_ROUNDS = 4
_UNKNOWN_CHARACTER = 1e-7
_CACHED_WORDS = 600_000
# Words scored at once; a word needs about 5 KB meanwhile.
_BLOCK = 4000
_BITS = 20
_BASE, _MIX = np.uint64(0x100000001B3), np.uint64(0x9E3779B97F4A7C15)


def _words(text: str) -> list[str]:
    """The words of a text in lower case; very long ones in parts."""
    words = _WORDS.findall(text.lower())
    if max(map(len, words), default=0) > _LONGEST_WORD:
        words = [w[i : i + _LONGEST_WORD] for w in words for i in range(0, len(w), _LONGEST_WORD)]
    return words


class Pieces:
    """The vocabulary as a hash table of letter sequences; a word begins with U+2581."""

    def __init__(self, pieces: list[str]):
        self.pieces = [p for p in pieces if 0 < len(p) <= _LONGEST_PIECE]
        self.table = np.zeros(1 << _BITS, np.int32)
        self.keys = np.zeros(len(self.pieces) + 1, np.uint64)
        for number, piece in enumerate(self.pieces, 1):
            key = np.uint64(0)
            with np.errstate(over="ignore"):
                for letter in piece:
                    key = key * _BASE + np.uint64(ord(letter) + 1)
                slot = int(key * _MIX >> np.uint64(64 - _BITS))
            while self.table[slot]:
                slot = (slot + 1) % (1 << _BITS)
            self.table[slot], self.keys[number] = number, key

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The numbers of the pieces with these keys; 0 where there is none."""
        slot = (keys * _MIX >> np.uint64(64 - _BITS)).astype(np.int64)
        number = self.table[slot]
        found = np.where(self.keys[number] == keys, number, 0)
        open_ = np.flatnonzero((number > 0) & (found == 0))
        while len(open_):
            slot[open_] = (slot[open_] + 1) % (1 << _BITS)
            number = self.table[slot[open_]]
            found[open_] = np.where(self.keys[number] == keys[open_], number, 0)
            open_ = open_[(number > 0) & (found[open_] == 0)]
        return found

    def cuts(self, words: list[str]) -> tuple[np.ndarray, dict[tuple[int, int], np.ndarray]]:
        """The words' lengths, and for each start and piece length the pieces found."""
        lengths = np.array([len(w) + 1 for w in words])
        width = int(lengths.max())
        letters = np.array(["▁" + w for w in words], f"U{width}").view(np.uint32).reshape(len(words), width).astype(np.uint64)
        found = {}
        for start in range(width):
            key = np.zeros(len(words), np.uint64)
            for size in range(1, min(_LONGEST_PIECE, width - start) + 1):
                key = key * _BASE + letters[:, start + size - 1] + np.uint64(1)
                found[start, size] = np.where(start + size <= lengths, self.find(key), 0)
        return lengths, found


def _forward(lengths: np.ndarray, cuts: dict, chances: np.ndarray) -> np.ndarray:
    """Probability of every beginning of every word: (letters, words, languages)."""
    width = int(lengths.max())
    total = np.zeros((width + 1, len(lengths), chances.shape[1]))
    total[0] = 1
    for stop in range(1, width + 1):
        for size in range(1, min(_LONGEST_PIECE, stop) + 1):
            piece = cuts[stop - size, size]
            part = chances[piece]
            if size == 1:
                part = np.where((piece == 0)[:, None], _UNKNOWN_CHARACTER, part)
                total[stop] += total[stop - 1] * part
            else:
                rows = np.flatnonzero(piece)
                total[stop, rows] += total[stop - size, rows] * part[rows]
    return total


def fit_pieces(vocabulary: Pieces, counts: dict[str, int]) -> np.ndarray:
    """The pieces' probabilities in one language, from its words' counts."""
    words, weights = list(counts), np.array(list(counts.values()), float)
    chances = np.full((len(vocabulary.pieces) + 1, 1), 1 / len(vocabulary.pieces))
    chances[0] = 0
    parts = [(slice(i, i + 20_000), *vocabulary.cuts(words[i : i + 20_000])) for i in range(0, len(words), 20_000)]
    for _ in range(_ROUNDS):
        expected = np.zeros(len(chances))
        for rows, lengths, cuts in parts:
            ahead = _forward(lengths, cuts, chances)[:, :, 0]
            everyone = np.arange(len(lengths))
            whole = ahead[lengths, everyone]
            behind = np.zeros_like(ahead)
            behind[lengths, everyone] = 1
            for start in range(int(lengths.max()) - 1, -1, -1):
                for size in range(1, min(_LONGEST_PIECE, int(lengths.max()) - start) + 1):
                    piece = cuts[start, size]
                    part = chances[piece, 0]
                    if size == 1:
                        part = np.where((piece == 0) & (start < lengths), _UNKNOWN_CHARACTER, part)
                    through = part * behind[start + size]
                    behind[start] += through
                    expected += np.bincount(piece, weights[rows] * ahead[start] * through / whole, len(chances))
        expected[0] = 0
        expected += 0.01
        chances = (expected / expected[1:].sum())[:, None]
        chances[0] = 0
    return chances[:, 0]


class Model:
    """Piece probabilities of several languages; scores texts."""

    def __init__(self, vocabulary: Pieces, languages: list[str], chances: np.ndarray):
        self.vocabulary, self.languages, self.chances = vocabulary, languages, chances
        self.forget()

    def forget(self) -> None:
        """Free the memory of the words seen so far."""
        self.places: dict[str, int] = {}
        self.scores = np.zeros((0, len(self.languages)))

    def _learn(self, words: set[str]) -> None:
        """Have scores of all ``words`` at hand."""
        new = sorted((w for w in words if w not in self.places), key=len)
        if len(self.places) + len(new) > _CACHED_WORDS:
            self.places, self.scores, new = {}, self.scores[:0], sorted(words, key=len)
        found = [self.scores]
        for at in range(0, len(new), _BLOCK):
            lengths, cuts = self.vocabulary.cuts(new[at : at + _BLOCK])
            found.append(np.log(_forward(lengths, cuts, self.chances)[lengths, np.arange(len(lengths))]))
        self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
        self.scores = np.concatenate(found)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The most likely language of each text and its posterior probability."""
        split = [_words(t) if t else [] for t in texts]
        self._learn(set().union(*split))
        languages, scores = [], []
        for words in split:
            if not self.languages or not any(any(map(str.isalpha, w)) for w in words):
                languages.append(UNKNOWN)
                scores.append(0.0)
                continue
            total = self.scores[np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))].sum(0)
            best = int(total.argmax())
            languages.append(self.languages[best])
            scores.append(float(1 / np.exp(total - total[best]).sum()))
        return languages, scores


def train(df: DataFrame, id_col: str, text_col: str, lang_col: str, vocabulary: str, texts: int = TRAINING_TEXTS) -> Model:
    """Fit a model on about ``texts`` labelled rows per language, picked by a hash of the id.

    ``vocabulary`` is the path of a SentencePiece model that every machine can
    read. Rows with a null text or language are not used.
    """
    labelled = df.select(
        F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"), F.col(f"`{lang_col}`").cast("string").alias("lang")
    ).filter("text IS NOT NULL AND lang IS NOT NULL")
    sizes = labelled.groupBy("lang").count().withColumn("share", F.lit(float(texts)) / F.col("count")).select("lang", "share")
    coin = F.pmod(F.xxhash64("id", F.lit(3)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    chosen = join_lookup(labelled, sizes, "lang", F.octet_length("lang") + 16).filter(coin < F.col("share")).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[str, Counter] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts.setdefault(lang, Counter()).update(_words(text.as_py()))
            rows = [(lang, word, n) for lang, own in counts.items() for word, n in own.items()]
            lang, word, n = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_pydict({"lang": pa.array(lang, pa.string()), "word": pa.array(word, pa.string()), "n": pa.array(n, pa.int64())})

    def fit(key: tuple, words: pd.DataFrame) -> pd.DataFrame:
        chances = fit_pieces(load_pieces(vocabulary), dict(zip(words["word"], words["n"])))
        return pd.DataFrame({"lang": [key[0]], "chances": [chances.tobytes()]})

    words = chosen.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    fitted = sorted(words.groupBy("lang").applyInPandas(fit, "lang string, chances binary").collect())
    pieces = load_pieces(vocabulary)
    chances = [np.frombuffer(row["chances"]) for row in fitted]
    return Model(pieces, [row["lang"] for row in fitted], np.stack(chances, 1) if chances else np.zeros((len(pieces.keys), 0)))


def load_pieces(path: str) -> Pieces:
    """The ordinary pieces of a SentencePiece model in lower case."""
    model = SentencePieceProcessor(model_file=path)
    ordinary = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return Pieces(sorted({model.id_to_piece(i).lower() for i in ordinary}))


def predict(df: DataFrame, text_col: str, model: Model, lang: str = "lang_pred", score: str = "score") -> DataFrame:
    """``df`` packed as ``row`` with its texts' languages and their probabilities.

    The language is ``und`` with score 0 for null texts, texts without a letter and
    models without languages. Equally likely languages go in alphabetical order.
    """

    packed = df.select(F.struct("*").alias("row"))
    # Texts that aren't strings yet are handed over beside their rows, all others within them alone.
    inside = df.columns.index(text_col) if text_col in df.columns and df.schema[text_col].dataType == T.StringType() else None
    if inside is None:
        packed = df.select(F.struct("*").alias("row"), F.col(f"`{text_col}`").cast("string").alias("text"))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            for batch in batches:
                texts = batch.column(1) if inside is None else batch.column(0).field(inside)
                found = [model.predict(texts.slice(i, 500).to_pylist()) for i in range(0, batch.num_rows, 500)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([x for f in found for x in f[0]], pa.string()), pa.array([x for f in found for x in f[1]], pa.float64())],
                    ["row", lang, score],
                )
        finally:
            # The Python process lives on and serves other stages.
            model.forget()
            pa.default_memory_pool().release_unused()

    schema = packed.select("row", F.lit("").alias(lang), F.lit(0.0).alias(score)).schema
    return packed.mapInArrow(score_batches, schema)


def keep_identified(df: DataFrame, text_col: str, model: Model, least: float = 0.5) -> DataFrame:
    """The rows of ``df`` whose language the model can tell with at least this probability."""
    found = predict(df, text_col, model)
    return found.filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least)).select("row.*")


def held_out(id_col: Column, parts: int, rest: int) -> Column:
    """Whether the checksum of an id, written as text, leaves ``rest`` when divided by ``parts``."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % parts == rest, F.lit(False))
