"""Tokens of two tokenizers lined up over the same bytes of each text.

Bytes at which tokens of both end cut a text into groups; within a group, each
token of one is linked with each of the other. Neither tokenizer joins a visible
character with a space after it, so both surely end a token there and the part
up to the next such place, a unit, can be encoded by itself.

Long texts are cut into chunks of any byte range, read by different tasks. A
chunk gives a ``Fragment``: text of a unit that began before the chunk, closed
groups, and text of a unit that goes on after it. Fragments are joined in pairs
or larger sets, in any bracketing, until one is left of each text.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from facetry.session import new_run_dir

CHUNK = 1 << 16
_KNOWN_UNITS = 600_000
_LONGEST_KNOWN = 64
_TEXTS = 200
_FAN_IN = 8
# Link counts of at most this many token pairs are sent to every task.
FREQUENT_PAIRS = 1 << 20


class Unit(NamedTuple):
    """The groups of a piece of text as ``a1,a2|b1;a3|b2``, and what they hold."""

    groups: str
    n_a: int
    n_b: int
    links: bytes  # a << 32 | b of every linked occurrence


class Fragment(NamedTuple):
    """``head``, then ``closed`` groups, then ``tail``; if nothing is closed, ``head`` is all there is."""

    head: str
    closed: str | None = None
    tail: str = ""


def units(text: str) -> list[str]:
    """``text`` cut before each space that follows a visible character; those spaces are left out."""
    return re.split(r"(?<=\S) ", text) if re.search(r"\s ", text) or text[:1] == " " else text.split(" ")


def measure(groups: str) -> Unit:
    """Count the tokens and links of some groups."""
    n_a, n_b, links = 0, 0, []
    for group in groups.split(";") if groups else ():
        a, b = ([int(token) for token in side.split(",")] for side in group.split("|"))
        n_a, n_b = n_a + len(a), n_b + len(b)
        links += [x << 32 | y for x in a for y in b]
    return Unit(groups, n_a, n_b, np.array(links, np.int64).tobytes())


class Aligner:
    """Aligns a byte-level tokenizer (A) with one of word pieces (B), remembering short units."""

    def __init__(self, path_a: str, path_b: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.a, self.b = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
        self.a.encode_special_tokens = True
        # Byte-level tokens spell bytes that aren't visible characters as the characters from U+0100 on.
        visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        hidden = [byte for byte in range(256) if byte not in visible]
        spelled = {chr(byte): byte for byte in visible} | {chr(0x100 + k): byte for k, byte in enumerate(hidden)}
        tokens = map(self.a.id_to_token, range(self.a.get_vocab_size()))
        self.bytes_a = [bytes([spelled[c] for c in token or "" if c in spelled]) for token in tokens]
        piece = lambda i: bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode()
        self.bytes_b = [piece(i) for i in range(self.b.get_piece_size())]
        self.known: dict[str, Unit | None] = {}

    def _align(self, text: str, ids_a: list[int], ids_b: list[int]) -> Unit | None:
        whole, bytes_a, bytes_b = f" {text}".encode(), self.bytes_a, self.bytes_b
        if b"".join([bytes_a[i] for i in ids_a]) != whole or b"".join([bytes_b[i] for i in ids_b]) != whole:
            return None
        groups, links, at_a, at_b, to_b, end_a, end_b = [], array("q"), 0, 0, 0, 0, 0
        for to_a, token in enumerate(ids_a, 1):
            end_a += len(bytes_a[token])
            while end_b < end_a:
                end_b += len(bytes_b[ids_b[to_b]])
                to_b += 1
            if end_a == end_b:
                if to_a - at_a == to_b - at_b == 1:
                    groups.append(f"{token}|{ids_b[at_b]}")
                    links.append(token << 32 | ids_b[at_b])
                else:
                    left, right = ids_a[at_a:to_a], ids_b[at_b:to_b]
                    groups.append(f"{','.join(map(str, left))}|{','.join(map(str, right))}")
                    links.extend([x << 32 | y for x in left for y in right])
                at_a, at_b = to_a, to_b
        return Unit(";".join(groups), len(ids_a), len(ids_b), links.tobytes())

    def lookup(self, wanted: set[str]) -> dict[str, Unit | None]:
        """The aligned tokens of each unit, after a space; None where a tokenizer changes the text."""
        new = list(wanted.difference(self.known))
        if len(self.known) + len(new) > _KNOWN_UNITS:
            self.known, new = {}, list(wanted)
        encoded = self.a.encode_batch_fast([f" {unit}" for unit in new], add_special_tokens=False)
        pieces = self.b.encode(new, num_threads=1) if new else []
        # An empty unit is the space at a text's end; the model adds no space to an empty text.
        found = {unit: self._align(unit, a.ids, b if unit else [self.b.piece_to_id("▁")]) for unit, a, b in zip(new, encoded, pieces)}
        self.known.update([(unit, made) for unit, made in found.items() if len(unit) <= _LONGEST_KNOWN])
        found.update([(unit, self.known[unit]) for unit in wanted.difference(found)])
        return found

    def groups(self, parts: list[str]) -> str:
        """The groups of adjoining units; ``!`` if a tokenizer changes any of them."""
        found = self.lookup(set(parts))
        return ";".join("!" if found[part] is None else found[part].groups for part in parts)

    def fragment(self, text: str) -> Fragment:
        """What a chunk of a text tells without its neighbours."""
        head, *rest = units(text)
        return Fragment(head, self.groups(rest[:-1]), rest[-1]) if rest else Fragment(head)

    def join(self, left: Fragment, right: Fragment) -> Fragment:
        """The fragment of two adjoining ranges; associative."""
        both = lambda *closed: ";".join(filter(None, closed))
        middle = (left.head if left.closed is None else left.tail) + right.head
        if left.closed is not None and right.closed is not None:
            return Fragment(left.head, both(left.closed, self.groups(units(middle)), right.closed), right.tail)
        first, *rest = units(middle)
        if left.closed is not None:
            return Fragment(left.head, both(left.closed, self.groups([first, *rest][:-1])), [first, *rest][-1])
        if right.closed is not None:
            return Fragment(first, both(self.groups(rest), right.closed), right.tail)
        return self.fragment(middle)

    def close(self, whole: Fragment) -> str:
        """All groups of a text, given the fragment of its whole range; empty if a tokenizer changes the text."""
        ends = [units(whole.head)] + ([units(whole.tail)] if whole.closed is not None else [])
        groups = ";".join(filter(None, [self.groups(ends[0]), whole.closed or "", *map(self.groups, ends[1:])]))
        return "" if "!" in groups else groups


@lru_cache(1)
def _aligner(path_a: str, path_b: str) -> Aligner:
    """A worker's aligner, kept from task to task."""
    return Aligner(path_a, path_b)


_COUNTS = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, pair_links array<int>"
_NOTHING = Unit("", 0, 0, b"")


def _summed(found: list[Unit]) -> dict[str, object]:
    """The result columns of a text made of these units."""
    texts, n_a, n_b, links = zip(*found) if found else ((), (), (), ())
    pairs, times = np.unique(np.frombuffer(b"".join(links), np.int64), return_counts=True)
    groups = ";".join(texts)
    return {
        "n_a": sum(n_a), "n_b": sum(n_b), "n_groups": groups.count("|"), "n_links": int(times.sum()),
        "groups": groups, "pairs": pairs, "pair_links": times.astype(np.int32),
    }


def align_tokens(df: DataFrame, id_col: str, text_col: str, path_a: str, path_b: str, chunk: int = CHUNK) -> DataFrame:
    """How the tokens of two tokenizers cover each text: one row per row of ``df``.

    ``id``; ``n_a``, ``n_b``: tokens of each; ``n_groups``; ``n_links``; ``groups``: the
    token ids of all groups in order, ``a1,a2|b1;a3|b2``; ``pairs``: the distinct
    linked id pairs as ``a << 32 | b``, and ``pair_links``, how often the text links each.

    ``path_a`` is a byte-level tokenizer's JSON file, which gets a space before
    the text; ``path_b`` a model of word pieces, which adds one. Every machine
    must be able to read both. Strings of special tokens are ordinary text. A
    null or empty text, or one that a tokenizer changes, has no tokens: zeros and
    an empty string. Texts longer than ``chunk`` are read by several tasks.
    Other columns are ignored, repeated rows are aligned each, and an empty
    table gives an empty result.
    """
    docs = df.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"))
    id_type = docs.schema["id"].dataType

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(path_a, path_b)
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS):
                part = batch.slice(at, _TEXTS)
                cut = [units(text) if text else [] for text in part.column(1).to_pylist()]
                known = aligner.lookup(set().union(*cut))
                found = [[known[unit] for unit in own] for own in cut]
                yield _rows(part.column(0), [_summed([_NOTHING] if None in own else own) for own in found])

    def _rows(ids: pa.Array, rows: list[dict[str, object]]) -> pa.RecordBatch:
        made = pa.Table.from_pylist(rows, schema=_SCHEMA)
        return pa.RecordBatch.from_arrays([ids, *[c.combine_chunks() for c in made.columns]], ["id", *made.column_names])

    short = docs.filter(F.length("text") <= chunk).mapInArrow(whole, f"id {id_type.simpleString()}, {_COUNTS}")
    return short.unionByName(_align_long(docs.filter(F.length("text") > chunk), path_a, path_b, chunk))


_SCHEMA = pa.schema([
    ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups", pa.string()),
    ("pairs", pa.list_(pa.int64())), ("pair_links", pa.list_(pa.int32())),
])


def _align_long(docs: DataFrame, path_a: str, path_b: str, chunk: int) -> DataFrame:
    """``align_tokens`` for long texts, by a tree of joined fragments."""
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "fragments")
    layout = "doc long, part long, head string, closed string, tail string"

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = _aligner(path_a, path_b)
        for batch in batches:
            for doc, part, text in zip(batch["doc"], batch["part"], batch["text"]):
                yield pd.DataFrame([(doc, part, *aligner.fragment(text))], columns=_FRAGMENT)

    def join(group: pd.DataFrame) -> pd.DataFrame:
        aligner, group = _aligner(path_a, path_b), group.sort_values("part")
        made = reduce(aligner.join, [Fragment(r.head, None if pd.isna(r.closed) else r.closed, r.tail) for r in group.itertuples()])
        return pd.DataFrame([(group["doc"].iat[0], group["part"].iat[0] // _FAN_IN, *made)], columns=_FRAGMENT)

    def close(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = _aligner(path_a, path_b)
        for batch in batches:
            for r in batch.itertuples():
                groups = aligner.close(Fragment(r.head, None if pd.isna(r.closed) else r.closed, r.tail))
                yield pd.DataFrame([{"doc": r.doc, **_summed([measure(groups)])}])

    docs.withColumn("doc", F.monotonically_increasing_id()).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    parts = texts.select("doc", "text", F.explode(F.expr(f"sequence(0L, (length(text) - 1L) div {chunk})")).alias("part")).select(
        "doc", "part", F.expr(f"substring(text, cast(part * {chunk} + 1 AS int), {chunk})").alias("text")
    )
    fragments = parts.repartition("doc", "part").mapInPandas(read, layout)
    longest = texts.agg(F.max(F.length("text"))).first()[0] or 0
    for _ in range(math.ceil(math.log(max(1, math.ceil(longest / chunk)), _FAN_IN))):
        fragments = fragments.groupBy("doc", F.expr(f"part div {_FAN_IN}").alias("set")).applyInPandas(join, layout)
    return texts.select("doc", "id").join(fragments.mapInPandas(close, f"doc long, {_COUNTS}"), "doc").drop("doc")


_FRAGMENT = ["doc", "part", "head", "closed", "tail"]


def score_links(aligned: DataFrame, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """How common each text's links are, from the rows of ``align_tokens``.

    A pair's count is the number of texts that link it. Adds ``count_sum``, the
    counts summed over a text's links, and ``n_best``, its links whose count is the
    highest of all pairs with the same A token, ties included; ``pairs`` and
    ``pair_links`` go. The rows are kept in the shared folder. Pairs that make up one in
    ``frequent`` of all texts' pairs, of which there are no more than ``frequent``, are
    looked up where the texts are; only the others are shuffled.
    """
    spark, folder = aligned.sparkSession, new_run_dir(aligned.sparkSession, "alignment")
    aligned.withColumn("_row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")

    counts = texts.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("count"))
    of_a = Window.partitionBy(F.expr("shiftright(pair, 32)"))
    counts.select("pair", "count", (F.col("count") == F.max("count").over(of_a)).alias("best")).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    least = (pairs.agg(F.sum("count")).first()[0] or 0) / frequent

    links = texts.select("_row", F.explode(F.arrays_zip("pairs", "pair_links")).alias("link")).select(
        "_row", F.col("link.pairs").alias("pair"), F.col("link.pair_links").cast("long").alias("times")
    )
    common = F.broadcast(pairs.filter(F.col("count") >= least))
    sums = [F.sum(F.col("count") * F.col("times")).alias("count_sum"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best")]
    known = links.join(common, "pair").groupBy("_row").agg(*sums)
    rare = links.join(common, "pair", "left_anti").join(pairs.filter(F.col("count") < least), "pair").groupBy("_row").agg(*sums)
    scored = known.unionByName(rare).groupBy("_row").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    return texts.drop("pairs", "pair_links").join(scored, "_row", "left").drop("_row").fillna(0, ["count_sum", "n_best"])
