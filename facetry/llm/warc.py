"""Web archives in seekable Zstandard bundles.

Pages are written as WARC/1.1 records. Records are grouped into frames that can
be decompressed on their own, and each bundle ends with a seek table: a
skippable frame, ignored by plain decompressors, that lists the sizes of all
frames. An index maps each record's id to its frame and its place therein, so
one record is read by decompressing one frame.

Of pages with equal payloads one is stored in full as a response; the others
are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetry.llm.skew import join_spread
from facetry.llm.storage import attempt_name, locate

FRAME_BYTES = 1 << 20
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "record_id string, bundle string, frame int, place long, length long"


def _urn(record_id: str) -> str:
    return f"<urn:x-page:{record_id}>"


def build_record(record_id: str | None, url: str | None, payload: bytes | None, size: int, sha1: str, refers_to: str | None, date: str) -> bytes:
    """One WARC record; a null ``payload`` makes a revisit record. ``sha1`` is in hexadecimal."""
    digest = base64.b32encode(bytes.fromhex(sha1)).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if payload is None else 'response'}",
        f"WARC-Record-ID: {_urn(record_id or '')}", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url:
        head.insert(3, "WARC-Target-URI: " + "".join(url.split()))
    if payload is None:
        head += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: {_urn(refers_to or '')}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The type, ids, payload and its digest and size, from a record's own bytes."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    stated = next(int(h.split(b":")[1]) for h in http.split(b"\r\n") if h.startswith(b"Content-Length:"))
    name = lambda urn: urn[len("<urn:x-page:") : -1] or None
    return {
        "record_id": name(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
        "refers_to": name(fields["WARC-Refers-To"]) if revisit else None,
        "payload": None if revisit else payload, "payload_bytes": stated if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit
        else base64.b32encode(hashlib.sha1(payload).digest()).decode(),
    }


class BundleWriter:
    """Writes records into frames and the seek table after them."""

    def __init__(self, out, frame_bytes: int = FRAME_BYTES):
        self.out, self.frame_bytes = out, frame_bytes
        self.packer, self.open, self.frames = zstandard.ZstdCompressor(level=3), io.BytesIO(), []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record; its frame's number and its place in the frame."""
        if self.open.tell() and self.open.tell() + len(record) > self.frame_bytes:
            self.flush()
        at = len(self.frames), self.open.tell()
        self.open.write(record)
        return at

    def flush(self) -> None:
        data = self.open.getvalue()
        packed = self.packer.compress(data)
        self.out.write(packed)
        self.frames.append((len(packed), len(data)))
        self.open = io.BytesIO()

    def close(self) -> None:
        if self.open.tell():
            self.flush()
        entries = b"".join(struct.pack("<II", *f) for f in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        self.out.write(struct.pack("<II", _SKIPPABLE, len(entries) + len(footer)) + entries + footer)
        self.out.close()


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, source):
        self.source, size = source, source.size()
        count, _, magic = struct.unpack("<IBI", source.read_at(9, size - 9))
        if magic != _SEEKABLE:
            raise ValueError("the bundle has no seek table")
        entries = source.read_at(8 * count, size - 9 - 8 * count)
        self.frames, at = [], 0
        for packed, full in struct.iter_unpack("<II", entries):
            self.frames.append((at, packed, full))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed, full = self.frames[number]
        return zstandard.ZstdDecompressor().decompress(self.source.read_at(packed, at), max_output_size=full)


def write_archive(df: DataFrame, id_col: str, url_col: str, html_col: str, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per row to bundles in ``folder``; returns the index.

    ``folder`` must be shared and not exist yet. A null html is an empty payload.
    Of rows with equal payloads the one with the largest id is the response. Null
    ids sort below all others: such a row is a response only in a group without
    ids. Rows equal in id and payload are records of the same type. Null urls give
    records without a target. ``date`` is the capture date of all records. Other
    columns are ignored; an empty table gives an empty index.
    """
    pages = df.select(
        F.col(f"`{id_col}`").alias("id"), F.col(f"`{url_col}`").cast("string").alias("url"),
        F.coalesce(F.col(f"`{html_col}`").cast("string"), F.lit("")).cast("binary").alias("payload"),
    )
    # Only digests and ids move to find the copies; each group's rows are spread.
    digests = pages.select("id", F.sha1("payload").alias("sha1"))
    groups = digests.groupBy("sha1").agg(F.max("id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    revisits = (
        join_spread(digests, groups, ["sha1"], "id")
        .filter(~F.col("id").eqNullSafe(F.col("first")))
        .select(F.col("id").alias("copy_id"), F.col("sha1").alias("copy_sha1"), F.col("first").cast("string").alias("refers_to"))
        .distinct()
    )
    records = (
        pages.withColumn("sha1", F.sha1("payload"))
        .join(revisits, F.col("id").eqNullSafe(F.col("copy_id")) & (F.col("sha1") == F.col("copy_sha1")), "left")
        .select(
            F.col("id").cast("string").alias("record_id"), "url", F.octet_length("payload").cast("long").alias("size"),
            F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"), "sha1", "refers_to",
        )
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            if bundle is None:
                store, base = locate(folder)
                store.create_dir(base, recursive=True)
                name = attempt_name("pages") + ".warc.zst"
                bundle = BundleWriter(store.open_output_stream(f"{base}/{name}", compression=None))
            rows = []
            for record in batch.to_pylist():
                data = build_record(date=date, **record)
                rows.append((record["record_id"], name, *bundle.add(data), len(data)))
            columns = zip(("record_id", "bundle", "frame", "place", "length"), zip(*rows))
            types = {"record_id": pa.string(), "bundle": pa.string(), "frame": pa.int32(), "place": pa.int64(), "length": pa.int64()}
            yield pa.RecordBatch.from_pydict({k: pa.array(v, types[k]) for k, v in columns})
        if bundle is not None:
            bundle.close()

    records.mapInArrow(write, _INDEX).write.parquet(f"{folder}/index")
    return df.sparkSession.read.parquet(f"{folder}/index")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All records of an archive, each frame decompressed once.

    record_id, url, record_type, refers_to, payload (null for revisits), and
    payload_bytes and payload_digest of the full payload.
    """
    columns = {
        "record_id": pa.string(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.string(),
        "payload": pa.binary(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
    }

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_bundle = open_frame = reader = data = None
        for batch in batches:
            found, held = [], 0
            for row in batch.to_pylist():
                if row["bundle"] != open_bundle:
                    store, base = locate(folder)
                    open_bundle, open_frame = row["bundle"], None
                    reader = BundleReader(store.open_input_file(f"{base}/{open_bundle}"))
                if row["frame"] != open_frame:
                    open_frame, data = row["frame"], reader.frame(row["frame"])
                found.append(parse_record(data[row["place"] : row["place"] + row["length"]]))
                held += row["length"]
                if held > 16 * FRAME_BYTES:
                    yield pa.RecordBatch.from_pydict({k: pa.array([r[k] for r in found], t) for k, t in columns.items()})
                    found, held = [], 0
            yield pa.RecordBatch.from_pydict({k: pa.array([r[k] for r in found], t) for k, t in columns.items()})

    index = spark.read.parquet(f"{folder}/index").repartition("bundle", "frame").sortWithinPartitions("bundle", "frame", "place")
    return index.select("bundle", "frame", "place", "length").mapInArrow(
        read, "record_id string, url string, record_type string, refers_to string, payload binary, payload_bytes long, payload_digest string"
    )


def read_record(spark: SparkSession, folder: str, record_id: str) -> dict | None:
    """One record by its id, reading only its frame; None if there is none."""
    row = spark.read.parquet(f"{folder}/index").filter(F.col("record_id") == record_id).first()
    if row is None:
        return None
    store, base = locate(folder)
    with store.open_input_file(f"{base}/{row['bundle']}") as source:
        data = BundleReader(source).frame(row["frame"])
    return parse_record(data[row["place"] : row["place"] + row["length"]])
