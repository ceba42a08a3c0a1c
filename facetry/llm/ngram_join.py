"""Similarity join of documents on word shingles by Jaccard similarity.

Two documents can only be similar if they share one of their first shingles in
any fixed order of all shingles. Documents that share such a shingle and have
fitting sizes form a tile. The places of the first shingle that two documents share
bound how much they can overlap, which rules out most pairs of a tile: those of
unrelated documents with a passage in common, for example. Then bit counts of hashed
bitmaps bound the overlap from above; the pairs that may still reach the
threshold are settled by intersecting the sorted arrays of their shingles.

Each tile first compares its documents with one of them, that with the fewest rare
shingles: the original, where a tile holds copies with changes. Pairs that this already
puts in one component need no further look, so a tile of near copies, however
large, costs one comparison a document. Only documents outside their tile's
largest component are then compared with the rest of the tile.

The order puts shingles that many documents share last. Of documents with few
such shingles only the first 32 places are used: a similar pair without a common
shingle among these has a probability below 1e-14.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from facetry.llm.components import components
from facetry.llm.skew import join_spread
from facetry.llm.word_hashes import hash_words
from facetry.operators.joins import join_lookup
from facetry.session import new_run_dir

WORDS = 5
PERCENT = 75

_PLACES = 32
_BITMAP_WORDS = 16
_COMMON_BITS = 22
_COMMON_FROM = 32
_RUN = 1 << 21
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5], np.uint64)


def shingles(text: str | None) -> np.ndarray:
    """The sorted hashes of a text's distinct 5-word shingles, without case of A-Z.

    A shorter text is one shingle; a text without words has none.
    """
    hashes = hash_words(text)
    if not len(hashes):
        return np.zeros(0, np.int64)
    size = min(WORDS, len(hashes))
    count = len(hashes) - size + 1
    mixed = np.full(count, size, np.uint64)
    for k in range(size):
        mixed += hashes[k : k + count] * _FACTORS[k]
        mixed ^= mixed >> np.uint64(29)
    mixed *= _FACTORS[0]
    mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed.view(np.int64))


def _common_slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes.view(np.uint64) * _FACTORS[1]) >> np.uint64(64 - _COMMON_BITS)


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that several documents of a run share, with their number."""
    run, held = [], 0

    def counted() -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(run), return_counts=True)
        return pa.RecordBatch.from_pydict({"slot": _common_slot(values[counts > 1]).astype(np.int64), "n": counts[counts > 1]})

    for batch in batches:
        for text in batch.column(0):
            run.append(shingles(text.as_py()))
            held += len(run[-1])
            if held > _RUN:
                yield counted()
                run, held = [], 0
    if run:
        yield counted()


def _common_shingles(texts: DataFrame) -> np.ndarray:
    """A table of fixed size that says which shingles are common.

    It only affects the order of shingles, so a wrong entry costs time, not results.
    """
    slots = texts.mapInArrow(_frequent, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).filter(F.col("n") >= _COMMON_FROM)
    words = slots.groupBy(F.expr("shiftright(slot, 6)").alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits"))
    table = np.zeros(1 << _COMMON_BITS - 6, np.int64)
    for word, bits in words.collect():
        table[word] = bits
    return np.unpackbits(table.view(np.uint8), bitorder="little").astype(bool)


def _first_shingles(found: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The shingles of which a similar document must share one."""
    late = common[_common_slot(found)]
    places = len(found) - -(-PERCENT * len(found) // 100) + 1
    if late.mean() <= 0.1:
        places = min(places, _PLACES)
    return np.concatenate([found[~late], found[late]])[:places]


def _bitmap(found: np.ndarray) -> np.ndarray:
    """Bits that each shingle flips: two bitmaps differ in no more bits than the sets in shingles."""
    places = (found.view(np.uint64) * _FACTORS[2]) >> np.uint64(54)
    odd = np.bincount(places.astype(np.int64), minlength=64 * _BITMAP_WORDS) & 1
    return np.packbits(odd.astype(bool), bitorder="little").view(np.int64)


def _describe(df: DataFrame, common: np.ndarray) -> DataFrame:
    """Per document: id, ref, its set's size and key, first shingles, bitmap and number of rare shingles."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, first, bitmaps, rare = [], [], [], [], []
            for text in batch.column(2):
                found = shingles(text.as_py())
                sizes.append(len(found))
                keys.append(xxh3_64_intdigest(found.tobytes()) - (1 << 63) if len(found) else None)
                first.append(_first_shingles(found, common) if len(found) else found)
                bitmaps.append(_bitmap(found))
                rare.append(int((~common[_common_slot(found)]).sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(first, pa.list_(pa.int64())), pa.array(bitmaps, pa.list_(pa.int64())), pa.array(rare, pa.int64())],
                ["id", "ref", "size", "key", "first", "bitmap", "rare"],
            )

    schema = df.select("id", "ref", F.lit(0).cast("long").alias("size"), F.lit(None).cast("long").alias("key"),
                       F.array(F.lit(0).cast("long")).alias("first"), F.array(F.lit(0).cast("long")).alias("bitmap"), F.lit(0).cast("long").alias("rare")).schema
    for field in schema.fields:
        field.nullable = True
    return df.select("id", "ref", "text").mapInArrow(describe, schema)


def _band(size: Column) -> Column:
    """The size band of a set: two bands for each step from a size to the largest similar one."""
    return F.floor(F.log(size.cast("double")) * (2 / math.log(100 / PERCENT)) + 1e-9).cast("int")


def _sizes_fit(a: Column, b: Column) -> Column:
    return 100 * F.least(a, b) >= PERCENT * F.greatest(a, b)


def _may_overlap(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The (a, b) pairs whose bitmaps don't rule out the threshold."""
    side = lambda x: sets.select(F.col("key").alias(x), F.col("size").alias(f"size_{x}"), F.col("bitmap").alias(f"bits_{x}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    apart = F.aggregate(F.zip_with("bits_a", "bits_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    total = F.col("size_a") + F.col("size_b")
    # With d differing shingles the overlap is (total - d) / 2 and the union (total + d) / 2.
    return both.filter(100 * (total - apart) >= PERCENT * (total + apart)).select("a", "b")


def _similar(pairs: DataFrame, arrays: DataFrame) -> DataFrame:
    """The pairs that reach the threshold, by intersecting their sorted arrays."""

    def intersect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.int64) for v in (one, other))
                small, large = (x, y) if len(x) <= len(y) else (y, x)
                at = np.minimum(np.searchsorted(large, small), len(large) - 1)
                shared = int((large[at] == small).sum())
                keep.append(100 * shared >= PERCENT * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda x: arrays.select(F.col("key").alias(x), F.col("all").alias(f"all_{x}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "all_a", "all_b").mapInArrow(intersect, "a long, b long")


def _arrays(docs: DataFrame, sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """The sorted shingles of the sets that occur in ``pairs``, made from one text of each."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct().join(sets.select("key", "ref"), "key").select("ref")

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                found = [shingles(text.as_py()).tobytes() for text in batch.column(0).slice(at, 1000)]
                keys = [xxh3_64_intdigest(x) - (1 << 63) for x in found]
                yield pa.RecordBatch.from_pydict({"key": pa.array(keys, pa.int64()), "all": pa.array(found, pa.binary())})

    texts = join_lookup(docs.select("ref", "text"), wanted, "ref", F.lit(16), "left_semi")
    return texts.select("text").mapInArrow(collect, "key long, all binary").groupBy("key").agg(F.first("all").alias("all"))


def _linked_sets(docs: DataFrame, described: DataFrame, folder: str) -> DataFrame:
    """(node, root) for all shingle sets that are similar to another one."""
    spark = docs.sparkSession

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sets = described.filter("key IS NOT NULL").groupBy("key").agg(
        F.min("ref").alias("ref"), F.first("size").alias("size"), F.first("bitmap").alias("bitmap")
    )
    sets = kept(sets, "sets")
    firsts = described.filter("key IS NOT NULL").select("key", "size", "rare", F.posexplode("first").alias("at", "shingle"))
    shared = firsts.groupBy("shingle").agg(F.min("key").alias("one"), F.max("key").alias("other")).filter("one != other").select("shingle")
    # If a pair's first common shingle is at this place, the other set can't be larger than ``most``.
    most = F.floor((100 * F.col("size") - (100 + PERCENT) * F.col("at")) / PERCENT)
    least = F.ceil(PERCENT * F.col("size") / 100)
    # A tile is named for the band of a pair's smaller set.
    bands = F.sequence(_band(least), F.least(_band(F.col("size")), _band(F.greatest("most", least))))
    members = kept(
        join_spread(firsts, shared, ["shingle"], "key").distinct().withColumn("most", most)
        .select("shingle", F.explode(bands).alias("band"), "key", "size", "most", "rare"), "members"
    )
    tile = ["shingle", "band"]

    # The set with the fewest rare shingles is the likeliest to be what others are copies of.
    own = _band(F.col("size")) == F.col("band")
    tiles = kept(
        members.groupBy(tile).agg(
            F.min(F.when(own, F.struct("rare", F.xxhash64("key").alias("h"), "key", "size"))).alias("centre"),
            F.min(F.when(own, F.col("size"))).alias("smallest"), F.count(F.lit(1)).alias("n"),
        ).filter("n > 1 AND centre IS NOT NULL"), "tiles"
    )
    first_pairs = kept(
        join_spread(members, tiles, tile, "key")
        .filter((F.col("key") != F.col("centre.key")) & _sizes_fit(F.col("size"), F.col("centre.size")))
        .select(F.col("key").alias("a"), F.col("centre.key").alias("b")).distinct(), "first_pairs"
    )
    likely = kept(_may_overlap(first_pairs, sets), "first_likely")
    links = kept(_similar(likely, kept(_arrays(docs, sets, likely), "first_arrays")), "first_links")

    grouped = components(links, "a", "b")
    able = join_spread(members, tiles.select(*tile, "smallest"), tile, "key").filter("most >= smallest")
    placed = kept(
        able.join(grouped, able["key"] == grouped["node"], "left").select(*tile, "key", "size", "most", own.alias("own"), F.coalesce("root", "key").alias("root")), "placed"
    )
    largest = (
        placed.groupBy(*tile, "root").agg(F.count(F.lit(1)).alias("n")).groupBy(tile)
        .agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.count(F.lit(1)).alias("groups")).filter("groups > 1")
    )
    outside = kept(join_spread(placed, largest, tile, "key").filter("root != main"), "outside")
    rest = placed.select(*tile, *(F.col(x).alias(f"{x}_b") for x in ("key", "size", "most", "own", "root")))
    more_pairs = (
        outside.join(rest, tile)
        .filter("root != root_b AND (own OR own_b) AND size <= most_b AND size_b <= most AND (root_b = main OR key < key_b)")
        .select(F.col("key").alias("a"), F.col("key_b").alias("b")).distinct()
    )
    tried = first_pairs.unionByName(first_pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    more_likely = kept(_may_overlap(more_pairs.join(tried, ["a", "b"], "left_anti"), sets), "more_likely")
    more_links = _similar(more_likely, kept(_arrays(docs, sets, more_likely), "more_arrays"))
    return components(links.unionByName(more_links), "a", "b")


def _with_refs(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.col(f"`{text_col}`").cast("string")
    return df.select(F.col(f"`{id_col}`").alias("id"), F.xxhash64(F.col(f"`{id_col}`"), text).alias("ref"), text.alias("text"))


def _components(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per row of ``df``: id, ref, size and its component: its lowest id and the ref of that row."""
    folder = new_run_dir(df.sparkSession, "ngram_join")
    docs = _with_refs(df, id_col, text_col)
    _describe(docs, _common_shingles(docs.select("text"))).write.parquet(f"{folder}/described")
    described = df.sparkSession.read.parquet(f"{folder}/described")
    linked = _linked_sets(docs, described, folder)

    copies = described.filter("key IS NOT NULL").groupBy("key").agg(F.min(F.when(F.col("id").isNotNull(), F.struct("id", "ref"))).alias("lowest"), F.min("ref").alias("any"), F.count(F.lit(1)).alias("n"))
    rooted = copies.join(linked, copies["key"] == linked["node"], "left").withColumn("root", F.coalesce("root", "key"))
    lowest = rooted.groupBy("root").agg(F.min("lowest").alias("lowest"), F.min("any").alias("any"), F.sum("n").alias("n")).filter("n > 1")
    lowest = join_spread(rooted.select("key", "root"), lowest.drop("n"), ["root"], "key").select("key", F.col("lowest.id").alias("component_id"), F.coalesce("lowest.ref", "any").alias("keeper"), F.lit(True).alias("grouped"))
    # Documents without words have no key; a key of their own keeps them apart.
    rows = described.select("id", "ref", "size", F.coalesce("key", "ref").alias("key"), F.col("key").isNull().alias("blank"))
    joined = join_spread(rows, lowest.withColumn("blank", F.lit(False)), ["key", "blank"], "ref", "left")
    return joined.select(
        "id", "ref", "size", F.when(F.col("grouped"), F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
        F.coalesce("keeper", "ref").alias("keeper"),
    )


def similar_documents(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per row of ``df``: ``id_col``, n_shingles and component_id.

    Documents are linked when 100 * intersection >= 75 * union of their distinct
    5-word shingles; component_id is the lowest id reachable by links. Null texts
    and texts without words have no shingles and no links. Null ids count as no
    id: they get their group's lowest id, or null. Repeated rows are reported
    each. Extra columns are ignored; an empty table gives an empty result.
    """
    return _components(df, id_col, text_col).select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), "component_id")


def keep_one_of_similar(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``df`` with one row of each group of similar documents: that with the lowest id.

    Rows without words stay. Of rows equal in id and text one stays if its text has words.
    """
    found = _components(df, id_col, text_col)
    decided = found.filter("size > 0").groupBy("ref").agg(F.first("keeper").alias("keeper"), F.count(F.lit(1)).alias("n"))
    settled = decided.filter("ref != keeper OR n > 1").select("ref", (F.col("ref") == F.col("keeper")).alias("repeated"))
    ref = F.xxhash64(F.col(f"`{id_col}`"), F.col(f"`{text_col}`").cast("string")).alias("ref")
    packed = df.select(F.struct("*").alias("row"), ref)
    alone = join_lookup(packed, settled.select("ref"), "ref", F.lit(16), "left_anti").select("row")
    once = join_lookup(packed, settled.filter("repeated").select("ref"), "ref", F.lit(16), "left_semi").groupBy("ref").agg(F.first("row").alias("row")).select("row")
    return alone.unionByName(once).select("row.*")
