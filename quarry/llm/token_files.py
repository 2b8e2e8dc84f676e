"""Token-id files: Parquet with one row per document, in ascending id order over all files.

The ids are a list column in dictionary encoding; ``doc_id``, ``n_tokens`` and positions are
columns of their own, so metadata reads touch no tokens. Row groups and pages are kept small
and carry page indexes, so a read of a few documents skips the rest.

Null texts count as empty: such a document holds only the end id. Rows that share an id are kept and
stand next to each other; rows without an id come first.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.textbuf import SPACE, text_chunks
from quarry.session import new_run_dir
from quarry.sources.files import read_table

CACHED_PIECES, CACHED_IDS = 600_000, 4_000_000
CHUNK_BYTES, BATCH_ROWS = 2 << 20, 1000
ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
STOP = np.isin(np.arange(256), list(b",.!?;:$%&*#|"))
FILE_SCHEMA = "doc_id long, shard int, shard_start long, n_tokens long, ids array<int>"


class PieceEncoder:
    """Encodes whole texts, handing each distinct piece of text to the tokenizer once.

    Byte-level BPE never joins text across a single space or line feed that stands between two
    visible characters, nor a letter and a stop after it. Texts are split before such spaces and
    stops and around such line feeds, and the pieces' ids are joined again. No cut follows a line
    feed before a character beyond ASCII: it may be white space, which would join the line feed. A
    text that spells an added token, such as an end mark, stays whole, as a cut could run through
    the token.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        special = {t.content: k for k, t in self.tokenizer.get_added_tokens_decoder().items()}
        # A divider that takes white space beside it would change the pieces.
        plain = [t.content for t in self.tokenizer.get_added_tokens_decoder().values() if t.special and not (t.lstrip or t.rstrip or t.single_word)]
        self.special, self.divider = list(special), (plain[0], special[plain[0]]) if plain else None
        self.known: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, dtype=np.int32), np.zeros(1, dtype=np.int64)

    def _trim(self) -> None:
        """Forget the newest pieces beyond the limits; frequent ones were met early and stay."""
        kept = min(CACHED_PIECES, int(np.searchsorted(self.ends, CACHED_IDS, side="right")) - 1)
        while len(self.known) > kept:
            self.known.popitem()
        self.ends = self.ends[:len(self.known) + 1]
        self.ids = self.ids[:self.ends[-1]]

    def _ids(self, text: str) -> np.ndarray:
        # A batch of one: only batches have the call that leaves out character offsets.
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.int32)

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces end to end and how many each has.

        Pieces are handed over a thousand at a time, with a special token as divider; where a
        piece spells an added token itself, each is handed over alone. Each group's result becomes
        an array at once, as the tokenizer's own result objects are many times larger.
        """
        whole = "\n".join(pieces)
        alone = self.divider is None or any(t in whole for t in self.special)
        if alone:
            coded = [self._ids(p) for p in pieces]
            return np.concatenate(coded), np.fromiter(map(len, coded), dtype=np.int64, count=len(coded))
        text, number = self.divider
        ids = np.concatenate([self._ids(text.join(pieces[k:k + 1000]) + text) for k in range(0, len(pieces), 1000)])
        stops = np.flatnonzero(ids == number)
        return np.delete(ids, stops), np.diff(stops, prepend=-1) - 1

    def _numbers(self, pieces: list[str]) -> np.ndarray:
        self._trim()
        numbers = np.fromiter(map(self.known.get, pieces, repeat(-1)), dtype=np.int64, count=len(pieces))
        unknown = np.flatnonzero(numbers < 0)
        if len(unknown):
            new, first = [pieces[i] for i in unknown.tolist()], len(self.known)
            ids, sizes = self._encode_pieces(new)
            numbers[unknown] = np.arange(first, first + len(new))
            self.known.update(zip(new, range(first, first + len(new)), strict=True))
            self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(sizes)))
            self.ids = np.concatenate((self.ids, ids))
        return numbers

    def encode(self, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all documents end to end, each closed by ``end_id``, and their offsets."""
        cut = np.zeros(len(data) + 1, dtype=bool)
        if len(data) > 2:
            space = SPACE[data]
            alone = space[1:-1] & ~(space[:-2] | space[2:])
            line = alone & (data[1:-1] == 0x0A)
            letter = (data[:-1] | 32) - np.uint8(97) < 26
            cut[1:-2] = (alone & (data[1:-1] == 0x20)) | line
            cut[2:-1] |= line & (data[2:] < 0x80)
            cut[1:-1] |= letter & STOP[data[1:]]
        raw = data.tobytes()
        for token in map(str.encode, self.special):
            at = raw.find(token)
            while at >= 0:
                row = np.searchsorted(offsets, at, side="right")
                cut[offsets[row - 1]:offsets[row]] = False
                at = raw.find(token, offsets[row])
        cut[offsets] = True
        cuts = np.flatnonzero(cut)
        lengths = np.zeros(len(offsets) - 1, dtype=np.int64)
        if len(cuts) < 2:
            return np.full(len(lengths), end_id, dtype=np.int32), np.arange(len(offsets))
        pieces = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(
            np.ascontiguousarray(data))).dictionary_encode()
        number = self._numbers(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())[pieces.indices.to_numpy()]
        first, sizes = self.ends[number], self.ends[number + 1] - self.ends[number]
        done = np.concatenate(([0], np.cumsum(sizes)))
        tokens = self.ids[np.repeat((first - done[:-1]).astype(np.int32), sizes) + np.arange(done[-1], dtype=np.int32)]
        bounds = done[np.searchsorted(cuts, offsets)]
        return np.insert(tokens, bounds[1:], end_id), bounds + np.arange(len(offsets))


def _encode(tokenizer_file: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, written = None, TaskContext.get().partitionId(), 0
        for batch in batches:
            encoder = encoder or PieceEncoder(tokenizer_file)
            for a, b, data, offsets in text_chunks(batch.column(1), CHUNK_BYTES):
                tokens, bounds = encoder.encode(data, offsets, end_id)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(np.full(b - a, shard, dtype=np.int32)),
                     pa.array(written + bounds[:-1]), pa.array(np.diff(bounds)),
                     pa.ListArray.from_arrays(bounds.astype(np.int32), tokens)],
                    ["doc_id", "shard", "shard_start", "n_tokens", "ids"])
                written += len(tokens)
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, id_col: str = "doc_id",
                      text_col: str = "text", files: int | None = None, row_group_bytes: int = 16 << 20,
                      page_bytes: int = 256 << 10) -> None:
    """Encode all texts and write them to ``path`` in id order, one range of ids per file.

    Texts reach the tokenizer in small batches, which bounds the memory beside the tokenizer's own.
    """
    conf = docs.sparkSession.conf
    files, usual_rows = files or int(conf.get("spark.sql.shuffle.partitions")), conf.get(ARROW_ROWS)
    encoded = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
               .repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id")
               .mapInArrow(_encode(tokenizer_file, end_id), FILE_SCHEMA))
    conf.set(ARROW_ROWS, str(min(BATCH_ROWS, int(usual_rows)) if int(usual_rows) > 0 else BATCH_ROWS))
    try:
        (encoded.write.option("compression", "zstd").option("parquet.enable.dictionary", "true")
         .option("parquet.block.size", row_group_bytes).option("parquet.page.size", page_bytes).parquet(path))
    finally:
        conf.set(ARROW_ROWS, usual_rows)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows (doc_id, start, n_tokens, ids); ``start`` counts the ids of all documents before it.

    Filters on ``doc_id`` and column choices reach the files.
    """
    stored = spark.read.schema(FILE_SCHEMA).parquet(path)
    totals = stored.groupBy("shard").agg(F.sum("n_tokens").alias("_n"))  # one row per file
    before = totals.select("shard", (F.sum("_n").over(Window.orderBy("shard")) - F.col("_n")).alias("_before"))
    return stored.join(F.broadcast(before), "shard").select(
        "doc_id", (F.col("shard_start") + F.col("_before")).alias("start"), "n_tokens", "ids")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(3)
        raw = ids.values.to_numpy().astype("<u4").view(np.uint8)
        ends = ids.offsets.to_numpy().tolist()
        sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())],
                                         ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_checksums(tokens: DataFrame) -> DataFrame:
    """Rows of ``read_token_files`` with the CRC-32 of each document's ids in place of the ids."""
    return tokens.mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def run_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every document as token ids, read the files back and return each one's place and checksum."""
    path = f"{new_run_dir(spark, 'token-files')}/tokens"
    write_token_files(read_table(spark, source_dir, "documents"), path,
                      os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_checksums(read_token_files(spark, path))
