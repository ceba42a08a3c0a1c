"""Scoring texts with a language model that mixes bit predictions.

A text is a sequence of lower-case words and an end. Each word is predicted bit
by bit by several predictors, each of which knows how often a bit was set after
another stretch of preceding letters; their counts lie in hash tables of fixed
size. A logistic mixer combines the predictions with weights from the set that a
gate picks by how much the longest contexts have seen. The weights are learned
online, each batch of words being predicted before it is learned from, and a
final table refines the mixed probability by how such predictions turned out.

Before a word is spelled, one more predictor says whether it is the word that
followed the same two words before: earlier in the text, where its trust adapts to
how often it was right so far, or in the training texts. Only where it is wrong,
or has nothing to say, is the word predicted bit by bit.

All statistics are sums over the distinct words of all training texts, so they
are gathered by Spark in one pass over the texts and one over the words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import compress, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetry.llm.word_hashes import hash_words
from facetry.session import new_run_dir

# Context lengths in letters (0: all letters of the word so far) and the bits of their tables.
CONTEXTS = ((1, 16), (2, 18), (3, 20), (4, 20), (0, 22))
# Words that make up at least this part of all training words are sent to every task.
FREQUENT_SHARE = 1e-6
SMOOTHING = 0.1
# Pairs of words that begin at least this part of all places are sent to every task with their
# successor; the texts' other pairs are joined with the table of all successors.
SUCCESSOR_SHARE = 2.5e-7
# A successor is remembered if it followed its pair this often in all training texts.
SUCCESSOR_COUNT = 2
# Bits of the filter that keeps a text's pairs without a successor from being shuffled. When
# there are far more pairs than bits, more of them are shuffled, which changes no score.
_FILTER_BITS = 26

_LEVELS = 7
_STEPS = 32
_BLOCK_BITS = 14
_BATCH = 1000
_PHI, _FACTOR = np.uint64(0x9E3779B97F4A7C15), np.uint64(0x100000001B3)
_OFFSETS = np.cumsum([0] + [1 << bits for _, bits in CONTEXTS])
# For each byte its bits from the highest on, and before each of them the bits seen so far after a leading 1.
_VALUES = np.arange(256)[:, None] >> np.arange(7, -1, -1) & 1
_SEEN_BITS = np.arange(256, 512)[:, None] >> np.arange(8, 0, -1)


def split_words(text: str | None) -> list[bytes]:
    """A text's words, lower case in A-Z, and the empty word that ends it."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), b""]


def _bits(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each bit of the words and the spaces after them: its word, its value and its table places."""
    data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    word = np.repeat(np.arange(len(words)), lengths)
    starts = (np.cumsum(lengths) - lengths)[word]
    inside = np.arange(len(data)) - starts
    letters = data.astype(np.uint64) + np.uint64(1)
    contexts = []
    for size, bits in CONTEXTS:
        if size:
            key = np.zeros(len(data), np.uint64)
            for back in range(1, size + 1):
                earlier = np.zeros(len(data), np.uint64)
                earlier[back:] = letters[:-back]
                key = key * _FACTOR + np.where(inside >= back, earlier, np.uint64(0))
        else:
            powers = np.cumprod(np.full(int(lengths.max()), _FACTOR, np.uint64))
            summed = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters * powers[inside])])
            key = summed[:-1] - summed[starts]
        contexts.append(((key ^ key >> np.uint64(31)) * _PHI >> np.uint64(64 - bits)).astype(np.int64))
    # All bits of a letter lie in one block of 256 places.
    seen = _SEEN_BITS[data]
    places = np.empty((len(CONTEXTS), len(data), 8), np.int64)
    for c, context in enumerate(contexts):
        np.bitwise_xor((context + _OFFSETS[c])[:, None], seen, out=places[c])
    return np.repeat(word, 8), _VALUES[data].ravel(), places.reshape(len(CONTEXTS), -1)


def _levels(seen: np.ndarray) -> np.ndarray:
    """How much a context has seen, in few steps."""
    return np.minimum(_LEVELS - 1, np.log2(1 + seen) / 2).astype(np.uint8)


def _gate(levels: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The set of weights for each bit, by the levels of its two longest contexts."""
    return levels[places[-2]].astype(np.int64) * _LEVELS + levels[places[-1]]


class Mixer:
    """Weights per gate and the table that refines the mixed probability."""

    def __init__(self):
        self.weights = np.full((_LEVELS * _LEVELS, len(CONTEXTS)), 0.3)
        self.outcomes = np.zeros((_LEVELS * _LEVELS * _STEPS, 2))

    def mix(self, odds: np.ndarray, gate: np.ndarray) -> np.ndarray:
        """The log-odds of each bit by all predictors."""
        return np.clip(np.einsum("cn,nc->n", odds, self.weights[gate]), -16, 16)

    def _step(self, mixed: np.ndarray, gate: np.ndarray) -> np.ndarray:
        return gate * _STEPS + np.clip((mixed * 2 + _STEPS / 2).astype(np.int64), 0, _STEPS - 1)

    def refine(self, mixed: np.ndarray, gate: np.ndarray) -> np.ndarray:
        """The probability of each bit, pulled towards how often such predictions came true."""
        off, on = self.outcomes.T
        seen = np.minimum(off + on, 1e4)
        # The share of bits that were on counts by how many were seen, up to half.
        trust = seen / (1e4 + seen) / (off + on + 1)
        step = self._step(mixed, gate)
        chance = (trust + 1e4 / (1e4 + seen))[step] / (1 + np.exp(-mixed)) + (trust * on)[step]
        return np.clip(chance, 1e-7, 1 - 1e-7)

    def learn(self, odds: np.ndarray, gate: np.ndarray, value: np.ndarray, times: np.ndarray) -> None:
        """Predict a batch of bits, then correct the weights and note the outcomes."""
        mixed = self.mix(odds, gate)
        chance = 1 / (1 + np.exp(-mixed))
        self.outcomes += np.bincount(2 * self._step(mixed, gate) + value, times, self.outcomes.size).reshape(-1, 2)
        error, spread = times * (value - chance), times * (chance * (1 - chance) + 1e-3)
        for c, odd in enumerate(odds):
            push = np.bincount(gate, error * odd, len(self.weights))
            curve = np.bincount(gate, spread * odd * odd, len(self.weights))
            self.weights[:, c] += 0.1 * push / (curve + 1e-3 * times.sum() + 1e-9)


class LanguageModel:
    """Counts of all contexts with the mixer on top."""

    def __init__(self, counts: np.ndarray, mixer: Mixer):
        # The mixer's inputs, worked out once for every place.
        off, on = counts.T
        self.odds = np.log((on + 0.4) / (off + 0.4)).astype(np.float32)
        self.levels = _levels(off + on)
        self.mixer = mixer

    def log10(self, words: list[bytes]) -> np.ndarray:
        """log10 probability of each word with the space after it."""
        word, value, places = _bits(words)
        gate = _gate(self.levels, places)
        chance = self.mixer.refine(self.mixer.mix(self.odds[places], gate), gate)
        return np.bincount(word, np.log10(np.where(value, chance, 1 - chance)), len(words))


def _with_end(text: str | None) -> np.ndarray:
    """The hashes of a text's words and of its end."""
    return np.append(hash_words(text), np.uint64(1))


def _before(hashes: np.ndarray) -> np.ndarray:
    """For each word a hash of the two words before it."""
    padded = np.concatenate([np.zeros(2, np.uint64), hashes])
    key = padded[1:-1] * _PHI + padded[:-2] * _FACTOR
    return (key ^ key >> np.uint64(32)).view(np.int64)


class Successors:
    """Which word follows two others, for the pairs that are frequent in all training texts."""

    def __init__(self, pairs: np.ndarray, words: np.ndarray, chances: np.ndarray):
        order = np.argsort(pairs)
        self.pairs, self.words, self.chances = pairs[order], words[order], chances[order]
        self.known = np.zeros(1 << 22, bool)
        self.known[pairs & (1 << 22) - 1] = True

    def missing(self, text: str | None) -> np.ndarray:
        """The text's distinct pairs that aren't among the frequent ones."""
        return np.setdiff1d(_before(_with_end(text)), self.pairs)

    def predict(self, text: str | None, more: pa.StructArray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Per word and the end: whether it was foreseen, and the log10 probability of being so or not.

        ``more`` holds the successors of the text's other pairs.
        """
        hashes = _with_end(text)
        before = _before(hashes)
        own = hashes.view(np.int64)
        guess, chance = np.zeros(len(own), np.int64), np.zeros(len(own))
        at = np.flatnonzero(self.known[before & (1 << 22) - 1])
        if len(self.pairs) and len(at):
            place = np.minimum(np.searchsorted(self.pairs, before[at]), len(self.pairs) - 1)
            same = self.pairs[place] == before[at]
            guess[at[same]], chance[at[same]] = self.words[place[same]], self.chances[place[same]]
        if more is not None and len(more):
            pairs, words, chances = (more.field(name).to_numpy(zero_copy_only=False) for name in ("pair", "word", "chance"))
            order = np.argsort(pairs)
            place = order[np.minimum(np.searchsorted(pairs, before, sorter=order), len(pairs) - 1)]
            same = pairs[place] == before
            guess[same], chance[same] = words[place[same]], chances[place[same]]
        order = np.argsort(before, kind="stable")
        again = np.flatnonzero(before[order[1:]] == before[order[:-1]])
        if len(again):
            here = np.sort(order[again + 1])
            last = np.zeros(len(own), np.int64)
            last[order[again + 1]] = order[again]
            right = own[last[here]] == own[here]
            trust = (2 + np.cumsum(right) - right) / (3 + np.arange(len(here)))
            better = trust > chance[here]
            guess[here[better]], chance[here[better]] = own[last[here[better]]], trust[better]
        foreseen = (guess == own) & (chance > 0)
        return foreseen, np.log10(np.where(foreseen, chance, 1 - chance))


def _count_successors(texts: DataFrame) -> DataFrame:
    """(pair, word, chance, places): each pair's most frequent successor, by sums over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, held = [], 0

        def counted() -> pa.RecordBatch:
            pairs, words = (np.concatenate(x) for x in zip(*run))
            order = np.lexsort((words, pairs))
            pairs, words = pairs[order], words[order]
            first = np.flatnonzero(np.concatenate([[True], (pairs[1:] != pairs[:-1]) | (words[1:] != words[:-1])]))
            return pa.RecordBatch.from_pydict({"pair": pairs[first], "word": words[first], "n": np.diff(np.append(first, len(pairs)))})

        for batch in batches:
            for text in batch.column(0):
                hashes = _with_end(text.as_py())
                run.append((_before(hashes), hashes.view(np.int64)))
                held += len(hashes)
                if held > 1 << 21:
                    yield counted()
                    run, held = [], 0
        if run:
            yield counted()

    return (
        texts.mapInArrow(count, "pair long, word long, n long").groupBy("pair", "word").agg(F.sum("n").alias("n"))
        .groupBy("pair").agg(F.max_by("word", F.struct("n", "word")).alias("word"), F.max("n").alias("n"), F.sum("n").alias("places"))
        .filter(F.col("n") >= SUCCESSOR_COUNT).select("pair", "word", (F.col("n") / (F.col("places") + 1.5)).alias("chance"), "places")
    )


def _pair_filter(pairs: DataFrame) -> np.ndarray:
    """A Bloom filter of the column ``pair`` with one hash: a bit for each value of its highest bits."""
    slot = F.shiftrightunsigned("pair", 64 - _FILTER_BITS)
    words = pairs.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.expr(f"bit_or(shiftleft(1L, CAST(shiftrightunsigned(pair, {64 - _FILTER_BITS}) & 63 AS INT)))").alias("bits"))
    found = words.toPandas()
    bits = np.zeros(1 << _FILTER_BITS - 6, np.int64)
    bits[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return bits


def _may_hold(bits: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Which of the pairs may be in the filter."""
    slot = pairs.view(np.uint64) >> np.uint64(64 - _FILTER_BITS)
    return (bits[slot >> np.uint64(6)].view(np.uint64) >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def _with_successors(docs: DataFrame, total: int, folder: str) -> tuple[Successors, DataFrame]:
    """The frequent pairs' successors, and ``docs`` with those of each text's other pairs as ``more``."""
    spark = docs.sparkSession
    _count_successors(docs.filter("NOT held_out").select("text")).write.parquet(f"{folder}/successors")
    table = spark.read.parquet(f"{folder}/successors")
    least = total * SUCCESSOR_SHARE
    found = table.filter(F.col("places") >= least).toPandas()
    frequent = Successors(found["pair"].to_numpy(np.int64), found["word"].to_numpy(np.int64), found["chance"].to_numpy(float))
    if least <= SUCCESSOR_COUNT:
        return frequent, docs.withColumn("more", F.lit(None).cast("array<struct<pair:long,word:long,chance:double>>"))

    rest = table.filter(F.col("places") < least).select("pair", "word", "chance")
    bits = _pair_filter(rest)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                pairs = [frequent.missing(text.as_py()) for text in part.column(1)]
                pairs = [p[_may_hold(bits, p)] for p in pairs]
                refs = np.repeat(part.column(0).to_numpy(zero_copy_only=False), [len(p) for p in pairs])
                yield pa.RecordBatch.from_pydict({"ref": refs, "pair": np.concatenate(pairs)})

    # Rows equal in id and text share their successors.
    docs = docs.withColumn("ref", F.xxhash64("id", "text"))
    asked = docs.select("ref", "text").mapInArrow(ask, "ref long, pair long")
    asked.join(rest, "pair").groupBy("ref").agg(F.collect_set(F.struct("pair", "word", "chance")).alias("more")).write.parquet(f"{folder}/more")
    return frequent, docs.join(spark.read.parquet(f"{folder}/more"), "ref", "left").drop("ref")


def _runs(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[list[bytes], np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, size):
            part = batch.slice(at, size)
            yield part.column(0).to_pylist(), part.column(1).to_numpy(zero_copy_only=False).astype(float)


def _count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts; words of held-out texts alone have n = 0."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text, held in zip(batch.column(0), batch.column(1).to_pylist()):
                words = split_words(text.as_py())
                counts.update(dict.fromkeys(words, 0) if held else words)
            if len(counts) > 400_000:
                yield pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.binary()), "n": pa.array(counts.values(), pa.int64())})
                counts = Counter()
        yield pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.binary()), "n": pa.array(counts.values(), pa.int64())})

    return docs.select("text", "held_out").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _gather_counts(words: DataFrame) -> np.ndarray:
    """How often each context's bit was off and on; a table of fixed size."""
    size = 1 << _BLOCK_BITS

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * _OFFSETS[-1])
        for run, times in _runs(batches, 1000):
            word, value, places = _bits(run)
            for place in places:
                np.add.at(counts, 2 * place + value, times[word])
        for block, part in enumerate(counts.astype(np.float32).reshape(-1, 2 * size)):
            used = np.flatnonzero(part).astype(np.int32)
            if len(used):
                yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "places": [used.tobytes()], "counts": [part[used].tobytes()]})

    def add(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(2 * size, np.float32)
        for places, counts in zip(parts["places"], parts["counts"]):
            total[np.frombuffer(places, np.int32)] += np.frombuffer(counts, np.float32)
        return pd.DataFrame({"block": [key[0]], "counts": [total.tobytes()]})

    parts = words.mapInArrow(gather, "block int, places binary, counts binary").groupBy("block").applyInPandas(add, "block int, counts binary")
    table = np.zeros((_OFFSETS[-1], 2), np.float32)
    for block, counts in parts.collect():
        table[block * size : (block + 1) * size] = np.frombuffer(counts, np.float32).reshape(-1, 2)
    return table


def _train_mixer(words: DataFrame, counts: np.ndarray) -> Mixer:
    """Learn the mixer online on each part of the words and average the weights."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer, seen = Mixer(), 0.0
        # One occurrence of the word itself is taken out of what it is predicted from.
        rest = np.maximum(counts - 1, 0)
        odds = np.log((np.stack([counts[:, 1], rest[:, 1]], 1) + 0.4) / (np.stack([rest[:, 0], counts[:, 0]], 1) + 0.4)).ravel()
        levels = _levels(np.maximum(counts.sum(1) - 1, 0))
        for run, times in _runs(batches, _BATCH):
            word, value, places = _bits(run)
            mixer.learn(odds[2 * places + value], _gate(levels, places), value, times[word])
            seen += times.sum()
        if seen:
            yield pa.RecordBatch.from_pydict({"seen": [seen], "weights": [mixer.weights.tobytes()], "outcomes": [mixer.outcomes.tobytes()]})

    mixer, total = Mixer(), 0.0
    sums = np.zeros_like(mixer.weights)
    for seen, weights, outcomes in words.mapInArrow(learn, "seen double, weights binary, outcomes binary").collect():
        sums += seen * np.frombuffer(weights).reshape(sums.shape)
        mixer.outcomes += np.frombuffer(outcomes).reshape(mixer.outcomes.shape)
        total += seen
    if total:
        mixer.weights = sums / total
    return mixer


def score_texts(df: DataFrame, id_col: str, text_col: str, held_out: Column) -> DataFrame:
    """Score every row with a model learned from the rows that aren't ``held_out``.

    ``id_col``; held_out; n_tokens: words and the end; n_known: those that occur in
    training; train_tokens: all training words; base_score: log10 probability by
    smoothed word frequencies; score: log10 probability by the model;
    bits_per_byte. A null text is empty, so its only word is the end. Rows with
    null or repeated ids are scored each by itself; extra columns are ignored; an
    empty table gives an empty result.
    """
    spark = df.sparkSession
    folder = new_run_dir(spark, "lm_score")
    docs = df.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"), held_out.alias("held_out"))
    _count_words(docs).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    learned = words.filter("n > 0")
    total, distinct = learned.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    counts = _gather_counts(learned)
    model = LanguageModel(counts, _train_mixer(learned, counts))
    spread = total + SMOOTHING * (distinct + 1)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run, times in _runs(batches, 1000):
            yield pa.RecordBatch.from_pydict({
                "word": pa.array(run, pa.binary()), "n": pa.array(times.astype(np.int64)),
                "base": np.log10((times + SMOOTHING) / spread), "model": model.log10(run),
            })

    words.mapInArrow(rate, "word binary, n long, base double, model double").write.parquet(f"{folder}/rated")
    rated = spark.read.parquet(f"{folder}/rated")
    # At most 1 / FREQUENT_SHARE words can be this frequent.
    frequent = rated.filter(F.col("n") >= max(1.0, total * FREQUENT_SHARE)).toPandas()
    places = dict(zip(map(bytes, frequent["word"]), range(len(frequent))))
    values = frequent[["base", "model"]].to_numpy()
    successors, asked = _with_successors(docs, total, folder)
    fields = "n_tokens long, n_bytes long, n_known long, base double, model double, rare array<binary>, spelled array<boolean>"

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, more in zip(batch.column(2), batch.column(3)):
                text = text.as_py()
                run = split_words(text)
                place = np.fromiter(map(places.get, run, repeat(-1)), np.int64, len(run))
                known = place >= 0
                foreseen, chances = successors.predict(text, more.values)
                rows.append((
                    len(run), sum(map(len, run)) + len(run), int(known.sum()), values[place[known], 0].sum(),
                    values[place[known & ~foreseen], 1].sum() + chances.sum(), list(compress(run, (~known).tolist())), ~foreseen[~known],
                ))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary()), pa.list_(pa.bool_()))
            columns = [pa.array(v, t) for v, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], names)

    names = ["id", "held_out", *(f.split(" ")[0] for f in fields.split(", "))]
    schema = spark.createDataFrame([], fields).schema
    for field in reversed(docs.select("id", "held_out").schema.fields):
        schema.fields.insert(0, field)
    schema = type(schema)(schema.fields)
    asked.select("id", "held_out", "text", "more").mapInArrow(look_up, schema).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    rest = (
        texts.select("row", F.explode(F.arrays_zip("rare", "spelled")).alias("found"))
        .select("row", F.col("found.rare").alias("word"), F.col("found.spelled").alias("spelled")).join(rated, "word").groupBy("row")
        .agg(F.sum((F.col("n") > 0).cast("long")).alias("rare_known"), F.sum("base").alias("rare_base"), F.sum(F.when(F.col("spelled"), F.col("model"))).alias("rare_model"))
    )
    plus = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))
    score = plus("model", "rare_model")
    return texts.drop("rare", "spelled").join(rest, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens", plus("n_known", "rare_known").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), plus("base", "rare_base").alias("base_score"), score.alias("score"),
        (-score * F.lit(float(np.log2(10))) / F.col("n_bytes")).alias("bits_per_byte"),
    )
