"""Near-duplicate documents by SuperMinHash signatures, banding, verification and union-find.

1. Each text becomes the set of its distinct word shingles (64-bit hashes). Texts with equal
   sets form a class; only the smallest id of a class goes on.
2. A SuperMinHash signature is cut into bands; documents that share a band meet in a bucket.
3. Every bucket member is compared with the bucket's smallest id on full shingle sets, so a
   bucket of n documents costs n comparisons, not n * n. Members that stay in another group
   than that centre are then compared with all other members, block by block inside tasks, so
   no link between groups that share a bucket is lost and only links leave the tasks.
4. Confirmed links are grouped by union-find.

Two texts that share 85% of their shingles miss each other in all bands once in two million pairs;
at 80% it is once in twenty thousand.
Null and empty texts have an empty set and are linked with nothing. Rows without an id are left out;
other ids must be distinct.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.textbuf import LOWER, mix, span_hashes, text_chunks, word_spans
from quarry.operators.graph import connected_components
from quarry.session import new_run_dir
from quarry.sources.files import read_table

BANDS, ROWS = 25, 5
BLOCK = 500
PROFILE = "id long, n_shingles long, set_a long, set_b long, bands array<long>"


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each document, end to end, and their offsets.

    A document with fewer words than ``width`` has its whole word sequence as one shingle.
    """
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    sets, sizes = [], np.zeros(len(offsets), dtype=np.int64)
    rolled = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
    for k in range(width):
        rolled += words[k:k + len(rolled)] * np.uint64(2 * k * k + 6 * k + 3) + (words[k:k + len(rolled)] >> np.uint64(k + 7))
    rolled = mix(rolled)
    for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist(), strict=True)):
        if b - a >= width:
            own = np.sort(rolled[a:b - width + 1])
            if len(own) > 1:
                own = own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif b > a:
            own = np.zeros(1, dtype=np.uint64)
            for k, word in enumerate(words[a:b]):
                own = mix(own + word + np.uint64(k + 1))
        else:
            continue
        sets.append(own)
        sizes[i + 1] = len(own)
    return np.concatenate(sets) if sets else np.zeros(0, dtype=np.uint64), np.cumsum(sizes)


def super_min_hash(values: np.ndarray, offsets: np.ndarray, slots: int) -> np.ndarray:
    """SuperMinHash signatures of many sets at once, one row of ``slots`` numbers per set.

    Each element deals the ranks 0, 1, 2, ... to the slots in its own random order; a slot
    keeps the smallest rank plus a random fraction. Ranks are dealt level by level, and a
    set leaves as soon as its largest slot value cannot fall any further.
    """
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    signature = np.full((len(offsets) - 1, slots), np.iinfo(np.uint32).max, dtype=np.uint32)
    flat, order = signature.reshape(-1), None
    for level in range(slots):
        if level:
            open_sets = signature.max(axis=1) >= np.uint32(level << 24)
            keep = open_sets[owner]
            if not keep.any():
                break
            if order is None:
                values, owner, slot = values[keep], owner[keep], slot[keep]
                order = np.tile(np.arange(slots, dtype=np.uint16), (len(values), 1))
                order[np.arange(len(values)), slot] = 0
            elif not keep.all():
                values, owner, order = values[keep], owner[keep], order[keep]
        draw = mix(values + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % (1 << 64)))
        picked = level + ((draw >> np.uint64(32)) % np.uint64(slots - level)).astype(np.int64)
        if order is None:
            slot = picked
        else:
            row = np.arange(len(values))
            slot = order[row, picked].astype(np.int64)
            order[row, picked] = order[:, level]
        rank = (np.uint32(level << 24) + (draw & np.uint64(0xFFFFFF)).astype(np.uint32))
        np.minimum.at(flat, owner * slots + slot, rank)
    return signature


def _profiles(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in text_chunks(batch.column(1)):
                values, bounds = shingle_sets(data, offsets, width)
                n = np.diff(bounds)
                bands = np.zeros((b - a, BANDS), dtype=np.uint64)
                filled = np.flatnonzero(n)
                if len(filled):
                    kept = np.concatenate(([0], np.cumsum(n[filled])))
                    rows = super_min_hash(values, kept, BANDS * ROWS).reshape(-1, BANDS, ROWS).astype(np.uint64)
                    key = np.arange(BANDS, dtype=np.uint64) * np.uint64(0x632BE59BD9B4E019) + np.uint64(1)
                    for k in range(ROWS):
                        key = mix(key + rows[:, :, k])
                    bands[filled] = key
                sums = np.concatenate(([np.uint64(0)], np.cumsum(values)))
                other = np.concatenate(([np.uint64(0)], np.cumsum(mix(values))))
                lists = pa.ListArray.from_arrays(
                    np.arange(0, (b - a + 1) * BANDS, BANDS, dtype=np.int32), bands.reshape(-1).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(n),
                     pa.array((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)),
                     pa.array((other[bounds[1:]] - other[bounds[:-1]]).view(np.int64)), lists],
                    ["id", "n_shingles", "set_a", "set_b", "bands"])
    return run


def _compare(width: int, percent: int):
    def sets_of(ids: np.ndarray, texts: pa.Array) -> dict[int, np.ndarray]:
        _, rows = np.unique(ids, return_index=True)
        found = {}
        for a, b, data, offsets in text_chunks(texts.take(pa.array(rows))):
            values, bounds = shingle_sets(data, offsets, width)
            found |= {int(ids[rows[i]]): values[bounds[i - a]:bounds[i - a + 1]] for i in range(a, b)}
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                left, right = batch.column(0).to_numpy(), batch.column(1).to_numpy()
                first, second = sets_of(left, batch.column(2)), sets_of(right, batch.column(3))
                linked = np.zeros(len(left), dtype=bool)
                for i, (x, y) in enumerate(zip(left.tolist(), right.tolist(), strict=True)):
                    x, y = first[x], second[y]
                    if 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)):
                        both = len(np.intersect1d(x, y, assume_unique=True))
                        linked[i] = 100 * both >= percent * (len(x) + len(y) - both)
                yield pa.RecordBatch.from_arrays([pa.array(left[linked]), pa.array(right[linked])], ["a", "b"])
    return run


def _confirm(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    with_left = pairs.join(texts.withColumnRenamed("id", "a"), "a").withColumnRenamed("text", "text_a")
    return (with_left.join(texts.withColumnRenamed("id", "b"), "b").select("a", "b", "text_a", "text")
            .mapInArrow(_compare(width, percent), "a long, b long"))


def linked_pairs(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets of ``left`` (rows) and ``right`` (columns) are similar enough.

    Intersections are counted as products of 0/1 matrices over the hashes that both sides hold.
    """
    one, two = np.concatenate(left), np.concatenate(right)
    shared = np.intersect1d(one, two)
    both = np.zeros((len(left), len(right)), dtype=np.float32)

    def places(values: np.ndarray, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(shared, values)
        known = (at < len(shared)) & (shared[np.minimum(at, len(shared) - 1)] == values)
        row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[known]
        order = np.argsort(at[known], kind="stable")
        return row[order], at[known][order]

    if len(shared):
        (row_a, at_a), (row_b, at_b) = places(one, left), places(two, right)
        for start in range(0, len(shared), 4096):
            flags = []
            for rows, at, count in ((row_a, at_a, len(left)), (row_b, at_b, len(right))):
                a, b = np.searchsorted(at, (start, start + 4096))
                flag = np.zeros((count, min(4096, len(shared) - start)), dtype=np.float32)
                flag[rows[a:b], at[a:b] - start] = 1
                flags.append(flag)
            both += flags[0] @ flags[1].T
    sizes = np.add.outer([float(len(s)) for s in left], [float(len(s)) for s in right])
    return 100 * both.astype(np.float64) >= percent * (sizes - both)


def _compare_blocks(width: int, percent: int):
    """Compare the rows of every block with ``apart`` set with its other rows; rows come in block order."""
    def links(rows: pa.Table) -> pa.RecordBatch:
        column, sets = rows.column("text"), []
        for _, _, data, offsets in text_chunks(column):
            values, bounds = shingle_sets(data, offsets, width)
            sets += np.split(values, bounds[1:-1])
        ids, group, apart = (rows.column(c).to_numpy() for c in ("id", "component", "apart"))
        one, two = np.flatnonzero(apart), np.flatnonzero(~apart)
        a = b = np.zeros(0, dtype=np.int64)
        if len(one) and len(two):
            a, b = np.nonzero(linked_pairs([sets[i] for i in one], [sets[i] for i in two], percent)
                              & (group[one][:, None] != group[two]))
        return pa.RecordBatch.from_arrays([pa.array(ids[one[a]]), pa.array(ids[two[b]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([waiting, table]) if waiting else table
            block = table.column("block").to_numpy()
            cuts = [0, *(np.flatnonzero(block[1:] != block[:-1]) + 1).tolist()]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                yield links(table.slice(a, b - a))
            waiting = table.slice(cuts[-1])
        if waiting:
            yield links(waiting)
    return run


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: id, ``n_shingles`` and ``component_id``, the smallest id of its group.

    Documents are linked when 100 * intersection >= ``percent`` * union of their sets of
    ``width``-word shingles (A-Z lower-cased). An empty input gives an empty result.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{run}/{name}")
        return spark.read.parquet(f"{run}/{name}")

    texts = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    profiles = stored(texts.mapInArrow(_profiles(width), PROFILE), "profiles")
    filled = profiles.filter("n_shingles > 0")
    classes = filled.groupBy("set_a", "set_b", "n_shingles").agg(F.min("id").alias("rep"))
    members = stored(filled.select("id", "set_a", "set_b", "n_shingles")
                     .join(classes, ["set_a", "set_b", "n_shingles"]).select("id", "n_shingles", "rep"), "members")

    heads = members.filter("id = rep").select("id")
    buckets = (filled.select("id", F.explode("bands").alias("bucket")).join(heads, "id", "left_semi"))
    centres = (buckets.groupBy("bucket").agg(F.min("id").alias("centre"), F.count("*").alias("_n"))
               .filter("_n > 1").drop("_n"))
    buckets = stored(buckets.join(centres, "bucket"), "buckets")

    stars = buckets.filter("id <> centre").select(F.col("id").alias("a"), F.col("centre").alias("b")).distinct()
    links = stored(_confirm(stars, texts, width, percent), "links")

    groups = connected_components(links, "a", "b")
    group_of = groups.select(F.col("node").alias("id"), "component")
    placed = (buckets.join(group_of, "id", "left")
              .join(group_of.select(F.col("id").alias("centre"), F.col("component").alias("_centre")), "centre", "left")
              .select("bucket", "id", F.coalesce("component", "id").alias("component"),
                      F.coalesce("_centre", "centre").alias("_centre"), "centre"))
    placed = stored(placed, "placed")
    is_apart = F.col("component") != F.col("_centre")
    blocks = (placed.groupBy("bucket").agg(F.count_if(is_apart).alias("_apart"), F.count("*").alias("_all"))
              .filter("_apart > 0").select("bucket", F.ceil(F.col("_apart") / BLOCK).alias("_m"), F.ceil(F.col("_all") / BLOCK).alias("_n")))
    inside = placed.join(blocks, "bucket")
    own = lambda parts: F.pmod(F.xxhash64("id"), parts)
    every = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))
    tested = (inside.filter(is_apart).select("bucket", "id", "component", F.lit(True).alias("apart"), own("_m").alias("_i"), every("_n").alias("_j"))
              .unionByName(inside.filter("id <> centre").select("bucket", "id", "component", F.lit(False).alias("apart"), every("_m").alias("_i"), own("_n").alias("_j"))))
    late = stored(tested.select(F.xxhash64("bucket", "_i", "_j").alias("block"), "id", "component", "apart").join(texts, "id")
                  .repartition("block").sortWithinPartitions("block")
                  .mapInArrow(_compare_blocks(width, percent), "a long, b long"), "late-links")
    if late.limit(1).count():
        groups = connected_components(links.unionByName(late), "a", "b")

    empty = profiles.filter("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("rep"))
    return (members.unionByName(empty)
            .join(groups.withColumnRenamed("node", "rep"), "rep", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.coalesce("component", "rep").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those whose group has a smaller id; columns stay as they are.

    A row that is there several times stays once.
    """
    kept = (near_duplicate_groups(docs, id_col, text_col, width, percent)
            .filter(F.col(id_col) == F.col("component_id")).select(id_col))
    return docs.join(kept, id_col, "left_semi").select(*docs.columns).dropDuplicates([id_col])


def run_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles, and which one is kept."""
    groups = near_duplicate_groups(read_table(spark, source_dir, "documents"), width=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
