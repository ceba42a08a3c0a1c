"""Benchmark passages in documents, found by q-gram counting and alignment.

Texts are compared without case (A-Z), spaces and ASCII punctuation. Benchmark
items are cut into overlapping windows, so that a part of an item is found too:
any ``PASSAGE`` letters and digits in a row, wherever in the item they begin, hold
a whole short window. Long windows add passages whose edits lie close together.
A window that occurs in a document with at most ``e`` edits shares at least
``length - q + 1 - q * e`` q-grams with it, all near one diagonal. So shared
q-grams are counted in overlapping diagonal bands; the bands that reach this
bound are verified by an alignment restricted to them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Q = 8
WINDOW = 100
# The shortest part of a longer item that is always found. At the default rate it
# may have as many edits as a short window, so each such window in it will do.
PASSAGE = 62
SHORT_WINDOW = 50
EDIT_RATE = 0.08
SHORTEST = 32
# Benchmarks are searched for in blocks of about this many bytes, so that what
# is sent to the executors stays small however large a benchmark is.
BLOCK_BYTES = 4 << 20

_PIECE = 1 << 19
_BITS = 20
_DROPPED = bytes(c for c in range(128) if not chr(c).isalnum())
_LOWER = bytes(range(256)).lower()
_HITS = "item_id string, start int, stop int, edits int"


def _folded(text: str) -> bytes:
    return text.encode("utf-8", "replace").translate(_LOWER, _DROPPED)


def _grams(data: np.ndarray) -> np.ndarray:
    """All 8-byte q-grams of ``data`` as integers."""
    grams = data.astype(np.uint64)
    for width in (1, 2, 4):
        grams = grams[:-width] | grams[width:] << np.uint64(8 * width)
    return grams


def _window_places(length: int) -> list[tuple[int, int]]:
    """Start and stop of an item's windows; an item that is shorter than a window is one."""
    places = set()
    for size, step in ((WINDOW, WINDOW // 2), (SHORT_WINDOW, PASSAGE - SHORT_WINDOW + 1)):
        last = max(0, length - size)
        places |= {(at, min(length, at + size)) for at in (*range(0, last, step), last)}
    return sorted(places)


def _bucket(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _BITS)


class PassageIndex:
    """The windows of some benchmark items with an index of their q-grams."""

    def __init__(self, items: list[tuple[str, str]], edit_rate: float = EDIT_RATE):
        self.items, self.windows = [], []
        for item, text in items:
            data = _folded(text)
            for start, stop in _window_places(len(data)) if len(data) >= SHORTEST else ():
                self.items.append(item)
                self.windows.append(np.frombuffer(data[start:stop], np.uint8))
        lengths = np.array([len(w) for w in self.windows], np.int64)
        self.edits = np.floor(lengths * edit_rate).astype(np.int64)
        self.needed = np.maximum(1, lengths - Q + 1 - Q * self.edits)
        grams = np.concatenate([_grams(w) for w in self.windows] or [np.zeros(0, np.uint64)])
        sizes = np.maximum(lengths - Q + 1, 0)
        owner = np.repeat(np.arange(len(lengths), dtype=np.int32), sizes)
        place = (np.arange(len(grams)) - np.repeat(np.cumsum(sizes) - sizes, sizes)).astype(np.uint8)
        order = np.argsort(grams, kind="stable")
        self.keys, self.first, self.count = np.unique(grams[order], return_index=True, return_counts=True)
        self.owner, self.place = owner[order], place[order]
        self.known = np.zeros(1 << _BITS, bool)
        self.known[_bucket(self.keys)] = True

    def search(self, data: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Verified occurrences in ``data``: window, start, stop and edits."""
        if len(data) < Q or not self.windows:
            return
        grams = _grams(data)
        at = np.flatnonzero(self.known[_bucket(grams)])
        found = np.minimum(np.searchsorted(self.keys, grams[at]), len(self.keys) - 1)
        same = self.keys[found] == grams[at]
        at, found = at[same], found[same]
        # Only places with enough shared q-grams within reach can hold a window.
        reach = WINDOW + int(self.edits.max())
        crowd = np.searchsorted(at, at + reach) - np.arange(len(at))
        starts = at[crowd >= self.needed.min()]
        if not len(starts):
            return
        before = np.searchsorted(starts, at, side="right") - 1
        near = (before >= 0) & (at - starts[np.maximum(before, 0)] <= reach)
        at, found = at[near], found[near]

        counts = self.count[found]
        entry = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(self.first[found], counts)
        window = self.owner[entry].astype(np.int64)
        diagonal = np.repeat(at, counts) - self.place[entry] + WINDOW
        # Bands of 2(e+1) diagonals that overlap by half: any e+1 neighbours share one.
        band = diagonal // (self.edits[window] + 1)
        both = np.concatenate([window << 40 | band, window << 40 | np.maximum(band - 1, 0)])
        bands, shared = np.unique(both, return_counts=True)
        bands = bands[shared >= self.needed[bands >> 40]]
        for code in bands.tolist():
            window, band = code >> 40, code & (1 << 40) - 1
            step = int(self.edits[window]) + 1
            hit = align(self.windows[window], data, band * step - WINDOW, 2 * step, step - 1)
            if hit:
                yield window, *hit


def align(pattern: np.ndarray, data: np.ndarray, diagonal: int, width: int, budget: int) -> tuple[int, int, int] | None:
    """Where ``pattern`` occurs in ``data`` with at most ``budget`` edits.

    Only alignments that stay within ``budget`` of the ``width`` diagonals from
    ``diagonal`` on are tried. Returns start, stop and edits of the best one.
    """
    low, columns = diagonal - budget, np.arange(width + 2 * budget)
    first = max(0, low)
    exact = data[first : max(0, low + len(columns) + len(pattern))].tobytes().find(pattern.tobytes())
    if exact >= 0:
        return first + exact, first + exact + len(pattern), 0
    cost, origin = np.zeros(len(columns), np.int64), low + columns
    far = np.int64(1 << 20)
    for row, letter in enumerate(pattern):
        at = low + row + columns
        inside = (at >= 0) & (at < len(data))
        step = cost + np.where(inside, data[np.clip(at, 0, len(data) - 1)] != letter, 1)
        skipped = np.append(cost[1:] + 1, far)
        origin = np.where(skipped < step, np.append(origin[1:], 0), origin)
        step = np.minimum(step, skipped)
        # Extra letters in the data: the cheapest column to the left plus the way.
        rising = step - columns
        cheapest = np.minimum.accumulate(rising)
        source = np.maximum.accumulate(np.where(rising == cheapest, columns, 0))
        cost, origin = cheapest + columns, origin[source]
        if cost.min() > budget:
            return None
    best = int(cost.argmin())
    start, stop = max(0, int(origin[best])), min(len(data), low + len(pattern) + best)
    return (start, stop, int(cost[best])) if cost[best] <= budget and stop > start else None


def find_passages(texts: list[str | None], index: PassageIndex) -> dict[int, dict[str, tuple[int, int, int]]]:
    """Per text with a passage: its items with start, stop (in characters) and fewest edits."""
    found: dict[int, dict[str, tuple[int, int, int]]] = {}
    folded = [_folded(t) if t else b"" for t in texts]
    gap = bytes(Q)
    joined = np.frombuffer(gap.join(folded), np.uint8)
    ends = np.cumsum([len(t) + Q for t in folded])
    overlap = 2 * WINDOW
    for at in range(0, len(joined), _PIECE):
        for window, start, stop, edits in index.search(joined[at : at + _PIECE + overlap]):
            row = int(np.searchsorted(ends, at + (start + stop) // 2, side="right"))
            begin = int(ends[row]) - Q - len(folded[row])
            own = (max(0, at + start - begin), min(len(folded[row]), at + stop - begin), edits)
            items = found.setdefault(row, {})
            old = items.get(index.items[window], own)
            items[index.items[window]] = (min(old[0], own[0]), max(old[1], own[1]), min(old[2], edits))
    for row, items in found.items():
        raw = np.frombuffer(texts[row].encode("utf-8", "replace"), np.uint8)
        kept = np.flatnonzero(~np.isin(raw, np.frombuffer(_DROPPED, np.uint8)))
        character = np.cumsum((raw & 0xC0) != 0x80) - 1
        found[row] = {
            item: (int(character[kept[start]]), int(character[kept[stop - 1]]) + 1, edits)
            for item, (start, stop, edits) in items.items()
        }
    return found


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, edit_rate: float) -> Iterator[PassageIndex]:
    """Indexes over the benchmark, one block of bounded size at a time."""
    items = benchmark.select(F.col(f"`{item_col}`").cast("string").alias("item"), F.col(f"`{text_col}`").cast("string").alias("text"))
    items = items.filter("text IS NOT NULL").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(total / BLOCK_BYTES)
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        yield PassageIndex([tuple(row) for row in part.collect()], edit_rate)


def _some(texts: pa.Array) -> Iterator[tuple[int, list[str | None]]]:
    """A batch's texts in runs of moderate size, with each run's first row."""
    run, size, first = [], 0, 0
    for row, text in enumerate(texts):
        value = text.as_py()
        run.append(value)
        size += len(value or "")
        if size >= _PIECE:
            yield first, run
            run, size, first = [], 0, row + 1
    yield first, run


def benchmark_passages(
    df: DataFrame, id_col: str, text_col: str, benchmark: DataFrame, item_col: str, item_text_col: str,
    edit_rate: float = EDIT_RATE,
) -> DataFrame:
    """One row per document and benchmark item found in it.

    ``id_col``, item_id (as text), start and stop of the passage in the text, and
    the fewest edits of its windows. Documents without a passage have no row. Null
    and empty texts hold none; items that are null or shorter than 32 letters and
    digits are not looked for. Of longer items any 62 letters and digits in a row are
    found, with up to 4 edits at the default rate. Rows with null or repeated ids are reported each by
    itself; extra columns are ignored; empty tables give an empty result.
    """
    docs = df.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    schema = T.StructType([docs.schema["id"], *T._parse_datatype_string(_HITS).fields])
    result = df.sparkSession.createDataFrame([], schema)
    for index in _blocks(benchmark, item_col, item_text_col, edit_rate):

        def scan(batches: Iterator[pa.RecordBatch], index: PassageIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, hits = [], []
                for first, texts in _some(batch.column(1)):
                    for row, items in find_passages(texts, index).items():
                        rows += [first + row] * len(items)
                        hits += [(item, *span) for item, span in items.items()]
                item, start, stop, edits = zip(*hits) if hits else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(item, pa.string()), *(pa.array(v, pa.int32()) for v in (start, stop, edits))],
                    ["id", "item_id", "start", "stop", "edits"],
                )

        result = result.unionByName(docs.mapInArrow(scan, schema))
    return result.withColumnRenamed("id", id_col)


def drop_contaminated(
    df: DataFrame, text_col: str, benchmark: DataFrame, item_col: str, item_text_col: str, edit_rate: float = EDIT_RATE
) -> DataFrame:
    """The rows of ``df`` whose text holds no benchmark passage, all columns as they are."""
    place = df.columns.index(text_col)
    for index in _blocks(benchmark, item_col, item_text_col, edit_rate):

        def keep(batches: Iterator[pa.RecordBatch], index: PassageIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                for first, texts in _some(batch.column(place)):
                    clean[[first + row for row in find_passages(texts, index)]] = False
                yield batch.filter(pa.array(clean))

        df = df.mapInArrow(keep, df.schema)
    return df
