"""Mixing sources to target weights, by fixed-length word blocks and index permutations.

1. The words of each source are laid end to end and cut into blocks of ``block_words``, or
   shorter ones where a source is so small that whole blocks would miss its target.
2. A source's target decides how many block slots it fills. Whole passes over a source take
   every block once; what is left of the target takes that many further blocks.
3. The slots of each source are dealt over the output shards by a multinomial draw.
4. A slot's number is mapped to a block by a pseudorandom permutation of the source's blocks,
   and slots join blocks by (source, block).

Only one row per source and shard passes through the session's driver process; documents and
blocks never do. All draws depend on ``seed`` and the data alone, so reruns agree.
Null and empty texts have no words and fill no slot; null is a source of its own. Rows that share
an id are one document, and one of them counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.textbuf import text_chunks, word_spans
from quarry.session import new_run_dir
from quarry.sources.files import read_table

WORD = r"[^\x20\x09-\x0D]+"
DOCS_PER_RUN, LEAST_BLOCKS = 50_000, 100
SPANS = "struct<first: long, words: long>"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; null is 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def capped_shares(sizes: np.ndarray, weights: np.ndarray, total: float, cap: float) -> np.ndarray:
    """Split ``total`` by weight; shares stop at ``cap`` times their size and pass on the excess."""
    targets, is_open = np.zeros(len(sizes)), np.ones(len(sizes), dtype=bool)
    while is_open.any():
        share = max(0.0, total - targets[~is_open].sum()) * weights / weights[is_open].sum()
        over = is_open & (share > cap * sizes)
        if not over.any():
            targets[is_open] = share[is_open]
            break
        targets[over] = cap * sizes[over]
        is_open &= ~over
    return targets


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Pseudorandom permutation of 0 .. size-1 for each key (a Feistel network, walked into range)."""
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(size, 2))).astype(np.int64) + 1) // 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.ones(len(index), dtype=bool)
    while todo.any():
        x, m, h, k = out[todo], mask[todo], half[todo], key[todo].astype(np.uint64)
        left, right = x >> h, x & m
        for turn in range(4):
            f = (right + k + np.uint64(turn + 1)) * np.uint64(0x9E3779B97F4A7C15)
            f = (f ^ (f >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((f >> np.uint64(32)) & m)
        out[todo] = (left << h) | right
        todo = out >= size.astype(np.uint64)
    return out.astype(np.int64)


def _slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Expand (source_no, shard, first slot, slots, blocks, key) into single slots with their block."""
    for batch in batches:
        for source, shard, first, count, blocks, key in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            for at in range(first, first + count, 100_000):
                slot = np.arange(at, min(at + 100_000, first + count))
                n = len(slot)
                turn = slot // blocks
                block = permuted(slot % blocks, np.full(n, blocks), key + turn * 7919)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, source)), pa.array(np.full(n, shard)), pa.array(slot), pa.array(turn),
                     pa.array(block)], ["source_no", "shard", "slot", "turn", "block"])


def mix_sources(docs: DataFrame, weights: list[float], total_share: float = 1.5, max_repeats: float = 2.0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                block_words: int = 128, shards: int = 256, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """Return (documents with their sizes and targets, the mix).

    ``weights`` are dealt to the sources in code point order, null last, and repeat. The mix
    holds ``total_share`` times all words; no source is taken more than ``max_repeats`` times.
    The mix has one row per part of a document in a block slot: ``shard``, ``slot``, ``turn``
    (how often the source was used up before), ``source_no``, ``block``, id, ``first`` (the
    part's first word in its document) and ``words``.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "source-mix")
    (docs.select(F.col(id_col).alias("_id"), F.col(source_col).alias("_source"), word_count(F.col(text_col)).alias("size"))
     .dropDuplicates(["_id"]).write.parquet(f"{run}/sizes"))
    sizes = spark.read.parquet(f"{run}/sizes")
    found = sizes.groupBy("_source").agg(F.sum("size").alias("words"), F.count("*").alias("docs")).collect()
    found.sort(key=lambda r: (r._source is None, r._source or ""))
    words = np.array([r.words for r in found], dtype=np.int64)
    weight = np.array([weights[k % len(weights)] for k in range(len(found))], dtype=float)
    targets = capped_shares(words, weight, total_share * words.sum(), max_repeats)

    widths = (words // LEAST_BLOCKS).clip(1, block_words)
    rng, dealt = np.random.default_rng(seed), []
    for k, (n, target, width) in enumerate(zip(words.tolist(), targets.tolist(), widths.tolist(), strict=True)):
        blocks = -(-n // width)
        if blocks:
            slots = int(target // n) * blocks + min(blocks, round(target % n / width))
            counts = rng.multinomial(slots, np.full(shards, 1 / shards))
            firsts = np.cumsum(counts) - counts
            key = int(rng.integers(1 << 40))
            dealt += [(k, s, int(a), int(c), blocks, key) for s, (a, c) in enumerate(zip(firsts, counts, strict=True)) if c]
    table = spark.createDataFrame([(k, r._source, int(n), float(t), int(w)) for k, (r, n, t, w) in
                                   enumerate(zip(found, words, targets, widths, strict=True))],
                                  f"source_no long, _key {sizes.schema['_source'].dataType.simpleString()}, source_size long, target double, width long")
    # The rows here are few but become one per block. A stated number of partitions keeps them spread.
    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
    slots = (spark.createDataFrame(dealt, "source_no long, shard long, first long, slots long, blocks long, key long")
             .repartition(spread, "source_no", "shard")
             .mapInArrow(_slots, "source_no long, shard long, slot long, turn long, block long"))

    # A document's place among its source's words: places within runs of documents, plus the words of earlier runs.
    runs = max(1, sum(r.docs for r in found) // DOCS_PER_RUN)
    placed = (sizes.join(F.broadcast(table), F.col("_source").eqNullSafe(F.col("_key"))).drop("_key", "_source")
              .withColumn("_run", F.pmod(F.xxhash64("_id"), F.lit(runs))))
    filled = placed.filter("size > 0")
    within = Window.partitionBy("source_no", "_run").orderBy("_id")
    earlier = (filled.groupBy("source_no", "_run").agg(F.sum("size").alias("_sum"))
               .withColumn("_before", F.sum("_sum").over(Window.partitionBy("source_no").orderBy("_run")) - F.col("_sum"))
               .drop("_sum"))
    at = (filled.withColumn("_at", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
          .join(earlier, ["source_no", "_run"]).withColumn("_at", F.col("_at") + F.col("_before")))
    parts = (at.select("source_no", "_id", "_at", "size", F.explode(F.sequence(
                 F.expr("_at div width"), F.expr("(_at + size - 1) div width"))).alias("block"), "width")
             .withColumn("first", F.greatest(F.lit(0), F.col("block") * F.col("width") - F.col("_at")))
             .withColumn("words", F.least("size", (F.col("block") + 1) * F.col("width") - F.col("_at")) - F.col("first")))
    mix = (parts.select("source_no", "block", F.col("_id").alias(id_col), "first", "words")
           .join(slots.hint("merge"), ["source_no", "block"]))  # Spark would take the slots for a small table and broadcast them
    return placed.select(F.col("_id").alias(id_col), "size", "source_size", "target"), mix


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the text (first column) by its chosen word spans (last column)."""
    for batch in batches:
        texts, spans = [], batch.column(batch.num_columns - 1).to_pylist()
        for a, b, data, offsets in text_chunks(batch.column(0)):
            starts, ends, first = word_spans(data, offsets)
            for i in range(a, b):
                at, pieces, last = first[i - a], [], None
                size = first[i - a + 1] - at
                for span in sorted((s["first"], min(s["words"], size - s["first"])) for s in spans[i] if s["first"] < size):
                    if last == span[0]:
                        pieces[-1][1] = span[0] + span[1]
                    else:
                        pieces.append([span[0], span[0] + span[1]])
                    last = span[0] + span[1]
                whole = data[offsets[i - a]:offsets[i - a + 1]]
                texts.append(whole.tobytes().decode() if pieces == [[0, size]] else "\n".join(
                    data[starts[at + x]:ends[at + y - 1]].tobytes().decode() for x, y in pieces))
        yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), *batch.columns[1:-1]], batch.schema.names[:-1])


def mixed_documents(docs: DataFrame, weights: list[float], id_col: str = "doc_id", text_col: str = "text",
                    **options) -> DataFrame:
    """The mix as documents: one row per document and use of its source, holding the words taken.

    Columns stay as they are; a document used twice comes twice, one not drawn is left out.
    """
    _, mix = mix_sources(docs, weights, id_col=id_col, text_col=text_col, **options)
    chosen = mix.groupBy(id_col, "turn").agg(F.collect_list(F.struct("first", "words")).alias("_spans")).drop("turn")
    rest = [c for c in docs.columns if c != text_col]
    joined = docs.dropDuplicates([id_col]).join(chosen, id_col).select(text_col, *rest, "_spans")
    return joined.mapInArrow(_cut, docs.select(text_col, *rest).schema).select(*docs.columns)


def run_source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words the mix takes of each document, sources weighing 3, 1, 2 in turn."""
    sizes, mix = mix_sources(read_table(spark, source_dir, "documents"), weights=[3, 1, 2])
    taken = mix.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    return sizes.join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
