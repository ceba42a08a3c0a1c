"""Token ids of a corpus as flat binary files that can be memory-mapped.

A folder holds shards in ascending document order. Of each shard there are

* ``NAME.bin``: all token ids, little-endian unsigned integers of 16 bits, or
  32 bits if the vocabulary needs them, each document closed by an end id;
* ``NAME.idx``: 64-bit offsets into the shard, one per document and one for the
  end, counted in ids;
* ``NAME.ids``: the documents' 64-bit ids (the smallest value stands for null);

and ``shards``, a table of the shards with the number of ids before each: the
prefix sums over the shards' sizes. A document's place in the whole corpus is
its shard's base plus its offset.
"""

from __future__ import annotations

import os
import re
import sys
import zlib
from array import array
from collections import ChainMap
from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from facetry.llm.storage import attempt_name, locate

_NO_ID = np.iinfo(np.int64).min
# About how many pieces are remembered.
_CACHED_PIECES = 800_000
_LONGEST_CACHED = 64
_TEXTS = 250
# Words that are encoded as one text.
_WORDS = 1000
_MARKS = ".,;:!?"
# Characters among which every version of Unicode knows the same letters.
_LATIN = re.compile("[\\x00-\u024F]*").fullmatch
# White space other than single spaces and line ends between visible characters.
_SPACES = r"\x{9}\x{B}-\x{D}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
_SPACED = rf"[{_SPACES}]|[ \n][ \n]|\A[ \n]|[ \n]\z|\A\z"


class Encoder:
    """Encodes texts with a byte-level tokenizer, remembering frequent pieces.

    The tokenizer never joins a character with a space after it into one token,
    so a text can be cut before each space that follows a visible character and
    the pieces encoded once each. A single line end between visible characters is
    a token of its own. The result equals encoding the whole text, strings of
    special tokens included.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        # The same for words of letters alone, which needn't be searched for other places to cut.
        self.letters = self.tokenizer
        added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        if self.tokenizer.normalizer is None and not any(map(str.isalpha, added)):
            self.letters = Tokenizer(self.tokenizer.model)
            self.letters.pre_tokenizer = pre_tokenizers.Sequence([
                pre_tokenizers.Split(" ", "merged_with_next"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
            ])
        small = self.tokenizer.get_vocab_size() <= 1 << 16
        self.dtype, self.code = np.dtype("<u2" if small else "<u4"), "H" if small else "I"
        self.line_end, *marks = self._ids(["\n", *_MARKS])
        self.marks = dict(zip(_MARKS, marks))
        vocabulary = self.tokenizer.get_vocab()
        #: Whether a token begins with a space, which the tokenizer writes as U+0120.
        self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)
        self.spaced[[number for token, number in vocabulary.items() if token[0] == "\u0120"]] = True
        # By piece without the space before it; a line's first piece has its line end instead.
        # Pieces in ``earlier`` are forgotten unless they come again before ``known`` is full.
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = [array(self.code, e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        if sys.byteorder == "big":
            for ids in found:
                ids.byteswap()
        return [ids.tobytes() for ids in found]

    def _word_ids(self, words: list[str], letters: bool) -> list[bytes]:
        """The ids of each word with a space before it, found by encoding many words as one text.

        ``letters``: whether the words hold letters alone.
        """
        found = []
        for at in range(0, len(words), _WORDS):
            part = words[at : at + _WORDS]
            text = " " + " ".join(part)
            tokenizer = self.letters if letters and _LATIN(text) else self.tokenizer
            ids = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype)
            starts = np.flatnonzero(self.spaced[ids])
            if len(starts) != len(part) or starts[0]:
                # A special token's string among the words has taken a space.
                found += self._ids([" " + word for word in part])
                continue
            data, places = ids.tobytes(), (np.append(starts, len(ids)) * ids.itemsize).tolist()
            found += [data[a:b] for a, b in zip(places, places[1:])]
        return found

    def _learn(self, pieces: set[str]) -> Mapping[str, bytes]:
        """The ids of all ``pieces``; those too long to keep are not remembered."""
        known, marks = self.known, self.marks
        new = pieces.difference(known)
        if len(known) + len(new) > _CACHED_PIECES // 2:
            self.earlier, self.known = known, {}
            known, new = self.known, pieces
        earlier = self.earlier
        again = new.intersection(earlier)
        known.update([(p, earlier[p]) for p in again])
        new = new.difference(again)
        # A mark after a letter is a token of its own, so "word," needs only "word" and ",".
        marked = [p for p in new if p[-1] in marks and p[-2:-1].isalpha()]
        whole = new.difference(marked)
        whole.update([word for p in marked if (word := p[:-1]) not in known and word not in earlier])
        first = [p for p in whole if p[:1] == "\n"]
        whole.difference_update(first)
        words = list(filter(str.isalpha, whole))
        found = dict(zip(words, self._word_ids(words, True)))
        words = list(whole.difference(words))
        found.update(zip(words, self._word_ids(words, False)))
        found.update(zip(first, [self.line_end + ids for ids in self._ids([p[1:] for p in first])]))
        found.update([(p, (found.get(p[:-1]) or known.get(p[:-1]) or earlier[p[:-1]]) + marks[p[-1]]) for p in marked])
        long = {p: found[p] for p in found if len(p) > _LONGEST_CACHED}
        known.update(found if not long else {p: ids for p, ids in found.items() if p not in long})
        return ChainMap(long, known) if long else known

    def encode(self, texts: pa.Array | list[str]) -> list[bytes]:
        """Each text's ids as bytes of ``dtype``."""
        texts = pa.array(texts, pa.string()).cast(pa.large_string())
        spaced = pc.match_substring_regex(texts, _SPACED)
        plain = iter(self._encode_plain(texts.filter(pc.invert(spaced))))
        return [self._encode_spaced(text.as_py()) if own else next(plain) for text, own in zip(texts, spaced.to_pylist())]

    def _encode_plain(self, texts: pa.LargeStringArray) -> list[bytes]:
        """The ids of texts with single spaces and line ends alone, put together from those of their distinct pieces."""
        if not len(texts):
            return []
        first, none = pa.scalar("\n", texts.type), pa.scalar("", texts.type)
        pieces = pc.split_pattern(pc.binary_join_element_wise(first, pc.replace_substring(texts, "\n", " \n"), none), " ")
        coded = pieces.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = self._learn(set(distinct))
        ids = pa.array(list(map(known.__getitem__, distinct)), pa.large_binary()).take(coded.indices)
        _, ends, data = ids.buffers()
        places = np.frombuffer(ends, np.int64)[pieces.offsets.to_numpy() - pieces.offsets[0].as_py()].tolist()
        data, skip = data.to_pybytes(), len(self.line_end)
        return [data[a + skip : b] for a, b in zip(places, places[1:])]

    def _encode_spaced(self, text: str) -> bytes:
        """The ids of a text with other white space, in parts so that a long text needs little memory."""
        parts = re.split(r"(?<=\S)(?= )", text)
        return b"".join(ids for at in range(0, len(parts), 10_000) for ids in self._ids(parts[at : at + 10_000]))


@lru_cache(1)
def _encoder(path: str) -> Encoder:
    """A worker's encoder, kept from task to task."""
    return Encoder(path)


def write_token_files(df: DataFrame, id_col: str, text_col: str, folder: str, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Write the corpus to ``folder`` and return its table of shards.

    ``tokenizer`` is the path of a tokenizer file that every machine can read;
    ``folder`` must be shared and not exist yet. Documents are in ascending
    order of the integer ``id_col``, null first; rows with equal ids are ordered
    by text. A null or empty text gives only the end id. Other columns are
    ignored. An empty table gives no shards.
    """
    docs = df.select(
        F.col(f"`{id_col}`").cast("long").alias("id"), F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text")
    ).withColumn("tie", F.xxhash64("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, name, ids, offsets = None, attempt_name("tokens"), [], [0]
        out = None
        for batch in batches:
            if out is None:
                # The Python process may have served other stages, whose memory is not needed any more.
                pa.default_memory_pool().release_unused()
                encoder = _encoder(tokenizer)
                end = np.array([end_id], encoder.dtype).tobytes()
                store, base = locate(folder)
                store.create_dir(base, recursive=True)
                out = store.open_output_stream(f"{base}/{name}.bin", compression=None)
            for at in range(0, batch.num_rows, _TEXTS):
                for data in encoder.encode(batch.column(1).slice(at, _TEXTS)):
                    out.write(data + end)
                    offsets.append(offsets[-1] + len(data) // encoder.dtype.itemsize + 1)
            ids.append(batch.column(0).fill_null(_NO_ID).to_numpy(zero_copy_only=False).astype("<i8"))
        if out is None:
            return
        out.close()
        for suffix, values in (("idx", np.array(offsets, "<u8")), ("ids", np.concatenate(ids))):
            with store.open_output_stream(f"{base}/{name}.{suffix}", compression=None) as side:
                side.write(values.tobytes())
        yield pa.RecordBatch.from_pydict({
            "shard": [name], "dtype": [encoder.dtype.str], "documents": pa.array([len(offsets) - 1], pa.int64()),
            "tokens": pa.array([offsets[-1]], pa.int64()),
        })

    sizes = docs.repartitionByRange("id", "tie").sortWithinPartitions("id", "tie").select("id", "text").mapInArrow(
        write, "shard string, dtype string, documents long, tokens long"
    )
    sizes.write.parquet(f"{folder}/sizes")
    spark = df.sparkSession
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    based = spark.read.parquet(f"{folder}/sizes").withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    based.write.parquet(f"{folder}/shards")
    return spark.read.parquet(f"{folder}/shards")


def _mapped(uri: str, dtype: str) -> np.ndarray:
    """A file's numbers: memory-mapped where the storage is mounted, else read."""
    store, path = locate(uri)
    if store.type_name == "local":
        return np.memmap(path, dtype, "r")
    with store.open_input_file(path) as f:
        return np.frombuffer(f.read_buffer(), dtype)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document read back from ``folder``.

    id; start: ids of all documents before it; n_tokens: with the end id;
    ids_crc32: checksum of its ids as little-endian 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            at = f"{folder}/{shard['shard']}"
            tokens = _mapped(f"{at}.bin", shard["dtype"])
            offsets, ids = _mapped(f"{at}.idx", "<u8").astype(np.int64), _mapped(f"{at}.ids", "<i8")
            for lo in range(0, len(ids), 10_000):
                own = offsets[lo : lo + 10_001]
                sums = [zlib.crc32(tokens[a:b].astype("<u4")) for a, b in zip(own[:-1], own[1:])]
                part = ids[lo : lo + 10_000]
                yield pa.RecordBatch.from_pydict({
                    "id": pa.array(part, pa.int64(), mask=part == _NO_ID), "start": own[:-1] + shard["base"],
                    "n_tokens": np.diff(own), "ids_crc32": pa.array(sums, pa.int64()),
                })

    shards = spark.read.parquet(f"{folder}/shards").select("shard", "dtype", "base")
    return shards.repartition("shard").mapInArrow(read, "id long, start long, n_tokens long, ids_crc32 long")
