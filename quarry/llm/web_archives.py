"""Web archives as seekable Zstandard bundles of WARC records.

Each bundle holds independent frames of a few records and ends with a seek table, itself a
skippable frame, so any Zstandard reader can unpack the whole and any WARC reader can follow.
An index table maps record identifiers to their bundle, frame and offset within the frame.
The index is committed by Spark after the bundles are complete: a bundle of a lost or repeated
task is named in no index and never read.

Seek table: a skippable frame (magic 0x184D2A5E, size) with one pair of unsigned 32-bit numbers
per frame (compressed size, plain size), then the number of frames, a zero byte of flags and the
magic 0x8F92EAB1; all little-endian.

Of pages with equal payloads of at least ``min_revisit_bytes`` bytes the largest id is stored as
a response and the others as revisits without payload. Null pages have an empty payload; rows without an id
are left out.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.textbuf import text_chunks
from quarry.session import new_run_dir
from quarry.sources.files import read_table

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
INDEX = "page_id long, record_id string, bundle string, frame_start long, frame_size long, record_start long, record_size long"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"


def _record_id(page_id: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'page {page_id}')}>"


def warc_record(page_id: int, url: str | None, payload: bytes, digest: bytes, original: int | None) -> bytes:
    """One WARC 1.1 record; a revisit (``original`` set) carries no payload."""
    head = [b"WARC/1.1", b"WARC-Type: " + (b"response" if original is None else b"revisit"),
            b"WARC-Record-ID: " + _record_id(page_id).encode(), b"WARC-Date: 1970-01-01T00:00:00Z",
            b"WARC-Payload-Digest: sha1:" + base64.b32encode(digest), b"X-Page-ID: %d" % page_id,
            b"X-Payload-Length: %d" % len(payload)]
    if url is not None:
        head.append(b"WARC-Target-URI: " + url.encode().replace(b"\r", b"%0D").replace(b"\n", b"%0A"))
    if original is not None:
        head += [b"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 b"WARC-Refers-To: " + _record_id(original).encode(), b"X-Refers-To-Page: %d" % original]
        payload = b""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + payload
    head += [b"Content-Type: application/http; msgtype=response", b"Content-Length: %d" % len(block)]
    return b"\r\n".join(head) + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Headers (lower-case names) and payload of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    headers = {k.lower(): v for k, v in fields.items()}
    return headers, rest[:int(headers["content-length"])].partition(b"\r\n\r\n")[2]


class Bundle:
    """Writes records into frames of one bundle file and remembers where each lies."""

    def __init__(self, folder: str):
        self.files, base = fs.FileSystem.from_uri(folder)
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        self.out = self.files.open_output_stream(f"{base}/{self.name}", compression=None)
        self.packer, self.frames, self.at = zstandard.ZstdCompressor(level=3), [], 0
        self.waiting, self.size, self.done = [], 0, []

    def add(self, page_id: int, record: bytes) -> None:
        self.waiting.append((page_id, self.size, record))
        self.size += len(record)
        if self.size >= FRAME_BYTES:
            self.close_frame()

    def close_frame(self) -> None:
        if self.waiting:
            frame = self.packer.compress(b"".join(r for _, _, r in self.waiting))
            self.out.write(frame)
            self.done += [(p, _record_id(p), self.name, self.at, len(frame), start, len(r)) for p, start, r in self.waiting]
            self.frames.append((len(frame), self.size))
            self.at, self.waiting, self.size = self.at + len(frame), [], 0

    def close(self) -> None:
        self.close_frame()
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, 0x8F92EAB1)
        self.out.write(struct.pack("<II", 0x184D2A5E, len(table)) + table)
        self.out.close()


def read_seek_table(data: bytes) -> list[tuple[int, int, int]]:
    """(start, compressed size, plain size) of every frame, from the end of a bundle."""
    count, _, magic = struct.unpack("<IBI", data[-9:])
    if magic != 0x8F92EAB1:
        raise ValueError("not a seekable bundle")
    found, at = [], 0
    for packed, plain in struct.iter_unpack("<II", data[-9 - 8 * count:-9]):
        found.append((at, packed, plain))
        at += packed
    return found


def _index_rows(rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in INDEX.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names)


def _write(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            pages, urls, originals = (batch.column(k).to_pylist() for k in (0, 1, 3))
            for a, b, data, offsets in text_chunks(batch.column(2)):
                raw = data.tobytes()
                for i in range(a, b):
                    payload = raw[offsets[i - a]:offsets[i - a + 1]]
                    bundle = bundle or Bundle(folder)
                    original = originals[i] if originals[i] != pages[i] else None
                    bundle.add(pages[i], warc_record(pages[i], urls[i], payload, hashlib.sha1(payload).digest(), original))
                    if bundle.at >= BUNDLE_BYTES:
                        bundle.close()
                        yield _index_rows(bundle.done)
                        bundle = None
        if bundle:
            bundle.close()
            yield _index_rows(bundle.done)
    return run


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", min_revisit_bytes: int = 1000) -> None:
    """Write ``path``/bundles and the table ``path``/index. Page ids must be distinct."""
    spark = pages.sparkSession
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/bundles")
    hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hadoop)
    payload = F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8")
    rows = pages.filter(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                        F.col(html_col).alias("html"),
                        F.when(F.octet_length(payload) >= min_revisit_bytes, F.sha1(payload)).alias("_digest"))
    repeated = (rows.filter("_digest is not null").groupBy("_digest")
                .agg(F.max("page_id").alias("original"), F.count("*").alias("_n")).filter("_n > 1").drop("_n"))
    (rows.join(repeated, "_digest", "left").select("page_id", "url", "html", "original")
     .mapInArrow(_write(f"{path}/bundles"), INDEX).write.parquet(f"{path}/index"))


def _read(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = fs.FileSystem.from_uri(folder)
        unpacker, last, frame = zstandard.ZstdDecompressor(), None, b""
        for batch in batches:
            out = []
            for _, _, bundle, start, size, at, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if last != (bundle, start):
                    with files.open_input_file(f"{base}/{bundle}") as f:
                        f.seek(start)
                        frame, last = unpacker.decompress(f.read(size)), (bundle, start)
                head, payload = parse_record(frame[at:at + length])
                revisit = head["warc-type"] == "revisit"
                digest = (base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:")).hex() if revisit
                          else hashlib.sha1(payload).hexdigest())
                out.append((int(head["x-page-id"]), int(head["x-payload-length"]) if revisit else len(payload), digest,
                            head["warc-type"], int(head["x-refers-to-page"]) if revisit else None,
                            head.get("warc-target-uri"), payload))
            if out:
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)],
                                                 [c.split()[0] for c in RECORD.split(", ")])
    return run


def read_archives(index: DataFrame, path: str) -> DataFrame:
    """Records named by ``index`` (``path``/index or any selection of its rows), read frame by frame."""
    ordered = index.repartition("bundle", "frame_start").sortWithinPartitions("bundle", "frame_start", "record_start")
    return ordered.mapInArrow(_read(f"{path}/bundles"), RECORD)


def run_web_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every page, read the archives back and return each record's kind, size and digest."""
    path = new_run_dir(spark, "web-archives")
    write_archives(read_table(spark, source_dir, "pages"), path)
    return read_archives(spark.read.parquet(f"{path}/index"), path).drop("url", "payload")
