"""Exact removal of long byte strings that occur more than once in a collection of documents.

Two equal strings of ``length`` bytes choose the same anchor: the position with the smallest
hash in their first part. All strings of one anchor form a phrase, and

1. phrases with equal bytes are repeated as a whole; grouped counts of their hashes find them;
2. phrases that share only the bytes after the anchor are compared symbol by symbol. Their texts
   are laid side by side at the anchor, and a collection Burrows-Wheeler order is built column by
   column: each round puts one more symbol in front of every text, re-sorts the collection by a
   stable pass and updates the common prefixes of neighbours. Equal strings start in the same
   column, so each round needs only the order of the round before, and a neighbour with a common
   prefix of ``length`` bytes marks a repeated string.

Phrases, their counts and the texts to compare are written as tables in the session's shared
checkpoint folder and read in sequence. An anchor shared by more than ``crowd`` different phrases
is settled by grouped counts of its single strings instead, so no task holds an unbounded group.

Null text is empty. Matches never cross documents, may overlap and may lie in one document.
Rows without an id are left out; other ids must be distinct. An empty input gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.textbuf import mix, span_hashes, text_chunks
from quarry.session import new_run_dir, remove_own_folder
from quarry.sources.files import read_table

PHRASE = "core long, full_a long, full_b long, id long, first int, before int, strings int, starts array<int>"
TEXT = "core long, id long, first int, before int, strings int, once boolean, crowded boolean, bytes binary"
SPAN = "id long, start int, end int"
ROWS_AT_ONCE = 100_000


def _shared_bytes(length: int) -> int:
    """Bytes from the anchor on that lie in every string of the anchor."""
    return max(1, length // 5)


def phrases_of(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first string, anchor, number of strings) of every phrase; strings never cross ``offsets``."""
    reach = length - _shared_bytes(length) + 1
    gram = 1 << min(3, _shared_bytes(length).bit_length() - 1)
    codes = np.zeros(len(data) + length, dtype=np.uint64)
    codes[:len(data)] = data
    for k in range(gram.bit_length() - 1):
        codes[:-(1 << k)] |= codes[1 << k:] << np.uint64(8 << k)
    bits = np.uint64(int(len(codes)).bit_length())
    lowest = mix(codes + np.uint64(0x51ED270B)) >> bits << bits | np.arange(len(codes), dtype=np.uint64)
    width = 1
    while width * 2 <= reach:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    if reach > width:
        lowest = np.minimum(lowest[:width - reach], lowest[reach - width:])
    sizes = np.diff(offsets)
    long = np.flatnonzero(sizes >= length)
    counts = sizes[long] - length + 1
    starts = np.repeat(offsets[long] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    anchors = (lowest[starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1)
    at = np.flatnonzero(new)
    return starts[at], anchors[at], np.diff(np.append(at, len(starts)))


def _phrases(length: int):
    """One row per document and phrase; ``starts`` lists its places if the document repeats it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for a, b, data, offsets in text_chunks(batch.column(1)):
                first, anchor, strings = phrases_of(data, offsets, length)
                end, shape = first + strings - 1 + length, ((anchor - first) * 65_536 + strings).astype(np.uint64)
                row = np.searchsorted(offsets, first, side="right") - 1
                full_a = mix(span_hashes(data, first, end) + shape)
                full_b = mix(span_hashes(data ^ np.uint8(0xA5), first, end) + shape)
                order = np.argsort(row.astype(np.uint64) << np.uint64(40) | full_a >> np.uint64(24), kind="stable")
                new = np.ones(len(order), dtype=bool)
                new[1:] = np.any([x[order[1:]] != x[order[:-1]] for x in (row, full_a, full_b)], axis=0)
                sizes = np.diff(np.append(np.flatnonzero(new), len(order)))
                one, several = order[new], sizes > 1
                place = (first - offsets[row]).astype(np.int32)
                starts = pa.ListArray.from_arrays(
                    pa.array(np.concatenate(([0], np.cumsum(sizes * several))), pa.int32()),
                    pa.array(place[order[np.repeat(several, sizes)]]), mask=pa.array(~several))
                yield pa.RecordBatch.from_arrays([
                    pa.array(span_hashes(data, anchor[one], anchor[one] + _shared_bytes(length)).view(np.int64)),
                    pa.array(full_a[one].view(np.int64)), pa.array(full_b[one].view(np.int64)), pa.array(ids[a:b][row[one]]),
                    pa.array(place[one]), pa.array((anchor - first)[one].astype(np.int32)),
                    pa.array(strings[one].astype(np.int32)), starts], [c.split()[0] for c in PHRASE.split(", ")])
    return run


def _texts(length: int):
    """Cut the phrases listed for each document out of its text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, wanted = batch.column(0).to_pylist(), batch.column(2)
            bounds, fields = wanted.offsets.to_numpy(), wanted.values.flatten()
            for a, b, data, offsets in text_chunks(batch.column(1)):
                raw, rows = data.tobytes(), slice(int(bounds[a]), int(bounds[b]))
                core, first, before, strings, once, crowded = (f.to_numpy(zero_copy_only=False)[rows] for f in fields)
                doc = np.repeat(np.arange(a, b), np.diff(bounds[a:b + 1]))
                start = offsets[doc - a] + first
                cut = [raw[x:y] for x, y in zip(start.tolist(), (start + strings - 1 + length).tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(core), pa.array(np.array(ids)[doc]), pa.array(first), pa.array(before), pa.array(strings),
                    pa.array(once), pa.array(crowded), pa.array(cut, pa.binary())], [c.split()[0] for c in TEXT.split(", ")])
    return run


def repeated_strings(group: np.ndarray, data: np.ndarray, ends: np.ndarray, before: np.ndarray, strings: np.ndarray,
                     length: int) -> np.ndarray:
    """Which strings of each phrase also start in another phrase of its group (a row per phrase).

    ``group`` is ascending; phrase i has the bytes up to ``ends[i + 1]`` and its anchor ``before[i]``
    bytes after its first one.
    """
    n, widest = len(group), int(before.max())
    found = np.zeros((n, int(strings.max())), dtype=bool)
    group = np.unique(group, return_inverse=True)[1].astype(np.uint16 if n < 65_536 else np.int32)
    order, common = np.arange(n), np.zeros(n + 1, dtype=np.int32)
    for column in range(length - 1, -widest - 1, -1):
        at = column + before[order]
        inside = (at >= 0) & (at < strings[order] - 1 + length)
        symbol = np.where(inside, data[np.where(inside, ends[order] + at, 0)], np.uint16(256))
        ranks = np.argsort(symbol, kind="stable")
        own = group[order]
        ranks = ranks[np.argsort(own[ranks], kind="stable")]
        order, symbol, own = order[ranks], symbol[ranks], own[ranks]
        same = np.flatnonzero((symbol[1:] == symbol[:-1]) & (own[1:] == own[:-1]) & (symbol[1:] < 256)) + 1
        longer = np.zeros(n + 1, dtype=np.int32)
        if len(same):
            ranges = np.column_stack((ranks[same - 1] + 1, ranks[same] + 1)).reshape(-1)
            longer[same] = np.minimum.reduceat(common, ranges)[::2] + 1
        common = longer
        if column <= 0:
            hit = np.flatnonzero(common[:n] >= length)
            hit = order[np.concatenate((hit, hit - 1))]
            found[hit, column + before[hit]] = True
    return found


def _runs(found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, start, end) of every run of true values."""
    edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, start = np.nonzero(edges == 1)
    return row, start, np.nonzero(edges == -1)[1]


def _compare(length: int):
    def spans(batch: pa.RecordBatch) -> pa.RecordBatch:
        core, ids, first, before, strings, once = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(6))
        column = batch.column(7).cast(pa.large_binary())
        ends = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
        found = repeated_strings(core, np.frombuffer(column.buffers()[2], dtype=np.uint8), ends, before, strings, length)
        row, start, end = _runs(found & once[:, None])
        return pa.RecordBatch.from_arrays([pa.array(ids[row]), pa.array((first[row] + start).astype(np.int32)),
                                           pa.array((first[row] + end - 1 + length).astype(np.int32))], ["id", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in batches:
            if batch.num_rows:
                waiting.append(batch)
                rows += batch.num_rows
            if rows >= ROWS_AT_ONCE:  # hold back the last anchor, whose phrases may go on
                whole = pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
                core = whole.column(0).to_numpy()
                cut = int(np.argmax(core == core[-1]))
                if cut:
                    yield spans(whole.slice(0, cut))
                waiting, rows = [whole.slice(cut)], whole.num_rows - cut
        if waiting:
            yield spans(pa.Table.from_batches(waiting).combine_chunks().to_batches()[0])
    return run


def _single_strings(length: int):
    """One row per string of each phrase: its hash and place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for cut in range(0, whole.num_rows, 2000):
                batch, parts = whole.slice(cut, 2000), []
                for i, first, strings, once, data in zip(*(batch.column(k).to_pylist() for k in (1, 2, 4, 5, 7)), strict=True):
                    data, at = np.frombuffer(data, dtype=np.uint8), np.arange(strings)
                    parts.append((span_hashes(data, at, at + length).view(np.int64),
                                  span_hashes(data ^ np.uint8(0xA5), at, at + length).view(np.int64), np.full(strings, i),
                                  (first + at).astype(np.int32), (first + at + length).astype(np.int32), np.full(strings, once)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts, strict=True)],
                                                 ["hash_a", "hash_b", "id", "start", "end", "once"])
    return run


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200,
                   crowd: int = 50_000) -> DataFrame:
    """Byte ranges covered by strings that start at least twice: ``id`` and ``spans``, a list of (start, end).

    A document has a row for each of its repeated phrases, with all places of that phrase. Ranges may overlap.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "repeated-passages")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(f"{run}/{name}")
        return spark.read.parquet(f"{run}/{name}")

    texts = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    phrases = stored(texts.mapInArrow(_phrases(length), PHRASE), "phrases")
    copies = F.coalesce(F.array_size("starts"), F.lit(1))
    seen = phrases.groupBy("core").agg(F.sum(copies).alias("_n")).filter("_n > 1").select("core")
    repeated = stored(phrases.join(seen, "core", "left_semi"), "repeated")
    remove_own_folder(spark, f"{run}/phrases")

    kind = ["core", "full_a", "full_b"]
    kinds = stored(repeated.groupBy(*kind).agg(F.sum(copies).alias("seen"), F.min(F.struct("id", "first", "before", "strings")).alias("one")), "kinds")
    spans = (repeated.join(kinds.filter("seen > 1").select(*kind), kind, "left_semi")
             .select("id", F.transform(F.coalesce("starts", F.array("first")), lambda start: F.struct(
                 start.alias("start"), (start + F.col("strings") + (length - 1)).alias("end"))).alias("spans")))

    shared = (kinds.groupBy("core").agg(F.count("*").alias("_kinds"), F.min("seen").alias("_least"))
              .filter("_kinds > 1 and _least = 1").select("core", (F.col("_kinds") > crowd).alias("crowded")))
    wanted = (kinds.join(shared, "core").select("one.id", F.struct(
        "core", "one.first", "one.before", "one.strings", (F.col("seen") == 1).alias("once"), "crowded").alias("_phrase"))
        .groupBy("id").agg(F.collect_list("_phrase").alias("_phrases")))
    cut = stored(texts.join(wanted, "id").select("id", "text", "_phrases").mapInArrow(_texts(length), TEXT), "texts")
    partly = (cut.filter("not crowded").repartition("core").sortWithinPartitions("core").mapInArrow(_compare(length), SPAN))
    single = cut.filter("crowded").mapInArrow(
        _single_strings(length), "hash_a long, hash_b long, id long, start int, end int, once boolean")
    often = single.groupBy("hash_a", "hash_b").agg(F.count("*").alias("_n")).filter("_n > 1").drop("_n")
    crowded = single.filter("once").join(often, ["hash_a", "hash_b"], "left_semi").select("id", "start", "end")
    return spans.unionByName(partly.unionByName(crowded).select("id", F.array(F.struct("start", "end")).alias("spans")))


REPORT = "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def _remove(with_text: bool):
    """Turn (id, text, spans) into the rows of ``REPORT``, with the kept text if asked for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column(2).to_pylist()
            for a, b, data, offsets in text_chunks(batch.column(1)):
                raw, out = data.tobytes(), []
                for i in range(a, b):
                    text, merged = raw[offsets[i - a]:offsets[i - a + 1]], []
                    for start, end in sorted((s["start"], s["end"]) for s in spans[i] or ()):
                        if merged and start <= merged[-1][1]:
                            merged[-1][1] = max(merged[-1][1], end)
                        else:
                            merged.append([start, end])
                    cuts = [0, *(x for span in merged for x in span), len(text)]
                    kept = b"".join(text[x:y] for x, y in zip(cuts[::2], cuts[1::2], strict=True))
                    row = (len(text), len(text) - len(kept), len(merged), hashlib.sha256(kept).hexdigest())
                    out.append((*row, kept.decode("utf-8", "ignore")) if with_text else row)
                columns = [batch.column(0).slice(a, b - a), *map(pa.array, zip(*out, strict=True))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"][:len(columns)])
    return run


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", with_text: bool = False,
                    **options) -> DataFrame:
    """One row per document: id, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and, if asked for, ``kept``.

    The checksum is that of the remaining bytes; ``kept`` leaves out characters cut in half.
    """
    spans = (repeated_spans(docs, id_col, text_col, **options).groupBy("id")
             .agg(F.flatten(F.collect_list("spans")).alias("_spans")))
    texts = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return (texts.join(spans, "id", "left").select("id", "text", "_spans")
            .mapInArrow(_remove(with_text), REPORT + ", kept string" * with_text).withColumnRenamed("id", id_col))


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents without their repeated passages; those that lose all their words go.

    Documents that had no words before stay. Columns stay as they are.
    """
    kept = (remove_repeated(docs, id_col, text_col, with_text=True, **options)
            .select(F.col(id_col), F.when(F.col("n_removed") > 0, F.col("kept")).alias("_kept")))
    return (docs.join(kept, id_col, "left").filter(F.col("_kept").isNull() | F.col("_kept").rlike(r"[^\x20\x09-\x0D]"))
            .withColumn(text_col, F.coalesce("_kept", text_col)).select(*docs.columns))


def run_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur more than once."""
    return remove_repeated(read_table(spark, source_dir, "documents"))
