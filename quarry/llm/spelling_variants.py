"""Groups spelling variants: which words are one edit away from which, and which form is meant.

1. Whole texts are reduced to a vocabulary of words with their counts.
2. One edit damages only the front, the middle or the back of a word, so two near words agree in
   the rest. Words are dealt to lists by that rest, once per part and length; each list holds few
   words, however common one word or beginning is.
3. A list is sorted, so that words with a common prefix stand together. The edit matrix of a word
   against a prefix is computed once for the whole range that shares it, three cells a row, since
   one edit never leaves that band. Ranges whose prefix is already two edits away are skipped.
4. Tasks return one row per word, not pairs; these rows are summed.

Each word's form is its near word of largest count if that is at least ``ratio`` times its own;
roots follow forms to the last. Null and empty texts have no words; repeated rows count again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import new_run_dir

WORD = r"[A-Za-zÀ-ÿ]+"
CHUNK_ROWS, QUERY_ROWS = 100_000, 50_000
FRONT, BACK, MIDDLE = 0, 1, 2  # the part of a word that may differ in a list is: back, front, middle
NEAR = "word string, n long, n_near long, best struct<order: long, form: string>"


def word_counts(docs: DataFrame, text_col: str = "text", pattern: str = WORD) -> DataFrame:
    """Rows (word, n) over all texts; letters A to Z are lower-cased, no others."""
    words = F.explode(F.regexp_extract_all(text_col, F.lit(pattern), F.lit(0)))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (docs.select(words.alias("word")).select(F.translate("word", upper, upper.lower()).alias("word"))
            .groupBy("word").agg(F.count("*").alias("n")))


def _lists(vocabulary: DataFrame, min_length: int) -> DataFrame:
    """Each word once per list: turned so that what the list's words share comes first.

    ``least`` is the length of the shorter word of a pair, so a word of that length and one of a
    letter more meet in the same list.
    """
    size = F.length("word")
    rows = vocabulary.withColumn("least", F.explode(F.when(size > min_length, F.array(size - 1, size)).otherwise(F.array(size))))
    third = F.expr("least div 3")
    head, tail = F.left("word", F.col("least") - third), F.right("word", F.col("least") - third)
    turned = [(FRONT, F.col("word"), head), (BACK, F.reverse("word"), tail),
              (MIDDLE, F.concat(F.right("word", third), F.left("word", size - third)), F.concat(F.right("word", third), F.left("word", third)))]
    turned = F.array(*[F.struct(F.lit(side).alias("side"), text.alias("turned"), shared.alias("shared")) for side, text, shared in turned])
    return (rows.select("word", "n", "least", F.xxhash64(head).alias("head"), F.xxhash64(tail).alias("tail"), F.explode(turned).alias("_t"))
            .select(F.col("_t.side").alias("side"), "least", F.col("_t.turned").alias("turned"), "word", "n", "head", "tail",
                    F.col("_t.shared").alias("shared")))


def _shared_length(side: np.ndarray, least: np.ndarray) -> np.ndarray:
    third = least // 3
    return np.where(side == MIDDLE, 2 * third, least - third)


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words end to end, and their offsets."""
    texts = words.to_pylist()
    letters = np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
    return letters, np.concatenate(([0], np.cumsum(np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)))))


def common_prefixes(letters: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Length of the prefix that each word shares with the one before it; 0 for the first."""
    sizes = np.diff(offsets)
    lcp = np.zeros(len(sizes), dtype=np.int64)
    open_rows, depth = np.arange(1, len(sizes)), 0
    while len(open_rows):
        open_rows = open_rows[np.minimum(sizes[open_rows], sizes[open_rows - 1]) > depth]
        open_rows = open_rows[letters[offsets[open_rows] + depth] == letters[offsets[open_rows - 1] + depth]]
        depth += 1
        lcp[open_rows] = depth
    return lcp


def near_pairs(letters: np.ndarray, offsets: np.ndarray, lcp: np.ndarray, shared: np.ndarray,
               queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query row, row) of different words within one edit, inside lists that share a prefix.

    All words are scanned together, one letter a step. A state is a query, a range of sorted words
    with one prefix and the last row of its edit matrix (cells depth - 1, depth, depth + 1).
    """
    sizes = np.diff(offsets)
    first = np.flatnonzero(lcp < shared)  # lists begin where the shared prefix ends
    last = np.append(first[1:], len(sizes))
    own = np.searchsorted(first, queries, side="right") - 1
    pending = np.argsort(shared[queries], kind="stable")
    starts_at = shared[queries][pending]
    breaks = np.argsort(lcp, kind="stable")
    breaks_at = lcp[breaks]
    q = low = high = np.zeros(0, dtype=np.int64)
    row = np.zeros((0, 3), dtype=np.int64)
    found, depth = [], int(starts_at[0]) if len(starts_at) else 0
    padded = np.append(letters, -1)

    def letter(word: np.ndarray, at: int) -> np.ndarray:
        return np.where(at < sizes[word], padded[np.minimum(offsets[word] + at, len(letters))], -1)

    while len(q) or (len(starts_at) and depth <= starts_at[-1]):
        new = pending[np.searchsorted(starts_at, depth):np.searchsorted(starts_at, depth, side="right")]
        if len(new):
            q = np.concatenate((q, queries[new]))
            low, high = np.concatenate((low, first[own[new]])), np.concatenate((high, last[own[new]]))
            row = np.concatenate((row, np.tile([1, 0, 1], (len(new), 1))))
        # Words that end here stand first in their range. Words are distinct, so there is one at most.
        ends = sizes[low] == depth
        gap = sizes[q[ends]] - depth
        near = (np.abs(gap) <= 1) & (row[ends][np.arange(len(gap)), np.clip(gap + 1, 0, 2)] <= 1)
        found.append((q[ends][near], low[ends][near]))
        low = low + ends
        left = low < high
        q, low, high, row = q[left], low[left], high[left], row[left]
        # Split every range where its words part at this depth.
        cuts = np.sort(breaks[np.searchsorted(breaks_at, depth):np.searchsorted(breaks_at, depth, side="right")])
        a, b = np.searchsorted(cuts, low, side="right"), np.searchsorted(cuts, high)
        state = np.repeat(np.arange(len(q)), b - a + 1)
        inner = np.arange(len(state)) - np.repeat(np.cumsum(b - a + 1) - (b - a + 1), b - a + 1)
        cuts = np.append(cuts, 0)
        high = np.where(inner == (b - a)[state], high[state], cuts[np.minimum(a[state] + inner, len(cuts) - 1)])
        low = np.where(inner == 0, low[state], cuts[np.minimum(a[state] + inner - 1, len(cuts) - 1)])
        q, row, sign = q[state], row[state], letter(low, depth)
        before = np.where(letter(q, depth - 1) == sign, 0, 1) if depth else np.full(len(q), 2)
        one = np.minimum(row[:, 0] + before, row[:, 1] + 1)
        two = np.minimum(np.minimum(row[:, 1] + (letter(q, depth) != sign), row[:, 2] + 1), one + 1)
        three = np.minimum(row[:, 2] + (letter(q, depth + 1) != sign), two + 1)
        row = np.column_stack((one, two, three))
        alive = row.min(axis=1) <= 1
        q, low, high, row = q[alive], low[alive], high[alive], row[alive]
        depth += 1
    pairs = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, dtype=np.int64)] * 2
    other = pairs[0] != pairs[1]
    return pairs[0][other], pairs[1][other]


def _summary(table: pa.Table) -> pa.RecordBatch:
    """Per word of whole lists: how many near words they hold and the most frequent of them."""
    side, least, n, head, tail = (table[c].to_numpy() for c in ("side", "least", "n", "head", "tail"))
    letters, offsets = _letters(table["turned"])
    lcp, shared = common_prefixes(letters, offsets), _shared_length(side, least)
    lcp[1:][(side[1:] != side[:-1]) | (least[1:] != least[:-1])] = 0
    alone = (lcp < shared) & np.append(lcp[1:] < shared[1:], True)
    queries = np.flatnonzero(~alone)
    words, best = table["word"].combine_chunks(), []
    for at in range(0, len(queries), QUERY_ROWS):
        a, b = near_pairs(letters, offsets, lcp, shared, queries[at:at + QUERY_ROWS])
        # A pair may meet in several lists; only the first of them counts it.
        counted = np.diff(offsets)[a] + np.diff(offsets)[b] < 2 * least[a] + 2
        counted &= (side[a] == FRONT) | ((head[a] != head[b]) & ((side[a] == BACK) | (tail[a] != tail[b])))
        best.append((a[counted], b[counted]))
    a, b = (np.concatenate(x) for x in zip(*best, strict=True)) if best else (np.zeros(0, dtype=np.int64),) * 2
    rank = np.empty(len(words), dtype=np.int64)
    rank[pc.sort_indices(words).to_numpy()] = np.arange(len(words))
    order = np.lexsort((rank[b], -n[b], a))
    a, b = a[order], b[order]
    top = np.flatnonzero(np.diff(a, prepend=-1))
    counts = np.diff(np.append(top, len(a)))
    form = pa.StructArray.from_arrays([pa.array(-n[b[top]]), words.take(pa.array(b[top]))], ["order", "form"])
    return pa.RecordBatch.from_arrays([words.take(pa.array(a[top])), pa.array(n[a[top]]), pa.array(counts), form],
                                      ["word", "n", "n_near", "best"])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan sorted lists in chunks that end where a list ends."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) < CHUNK_ROWS:
            continue
        table = pa.Table.from_batches(held)
        lists = table["shared"].combine_chunks()
        last = len(lists) - 1
        differs = pc.not_equal(lists, lists[last]).to_numpy(zero_copy_only=False)
        for name in ("side", "least"):
            column = table[name].to_numpy()
            differs |= column != column[last]
        whole = int(np.flatnonzero(differs)[-1]) + 1 if differs.any() else 0
        held = table.slice(whole).to_batches()
        if whole:
            yield _summary(table.slice(0, whole))
    if held:
        yield _summary(pa.Table.from_batches(held))


def near_words(vocabulary: DataFrame, min_length: int = 7) -> DataFrame:
    """Per word of (word, n): ``n_near`` words within one edit and ``best``, the most frequent one."""
    lists = _lists(vocabulary, min_length)
    found = lists.repartition("side", "least", "shared").sortWithinPartitions("side", "least", "turned").mapInArrow(_scan, NEAR)
    alone = vocabulary.select("word", "n", F.lit(0).cast("long").alias("n_near"),
                              F.lit(None).cast("struct<order: long, form: string>").alias("best"))
    return alone.unionByName(found).groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def _roots(links: DataFrame, run: str) -> DataFrame:
    """Follow (word, form) to the last form. Every round doubles the steps taken."""
    spark, done = links.sparkSession, 0
    links.select("word", F.col("form").alias("root")).write.parquet(f"{run}/roots-0")
    while True:
        known = spark.read.parquet(f"{run}/roots-{done}")
        further = known.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        done += 1
        (known.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved"))
         .write.parquet(f"{run}/roots-{done}"))
        known = spark.read.parquet(f"{run}/roots-{done}")
        if not known.filter("moved").limit(1).count():
            return known.drop("moved")


def spelling_variants(docs: DataFrame, text_col: str = "text", pattern: str = WORD, min_length: int = 7, min_count: int = 2,
                      ratio: float = 10) -> DataFrame:
    """One row per word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Words have at least ``min_length`` letters and ``min_count`` occurrences. Ties between forms go
    to the first in code point order. A word without a form is its own root.
    """
    spark, run = docs.sparkSession, new_run_dir(docs.sparkSession, "spelling")
    word_counts(docs, text_col, pattern).filter((F.length("word") >= min_length) & (F.col("n") >= min_count)).write.parquet(f"{run}/words")
    usual: Column = -F.col("best.order") >= ratio * F.col("n")
    (near_words(spark.read.parquet(f"{run}/words"), min_length)
     .select("word", F.when(usual, F.col("best.form")).alias("form"), "n", "n_near", F.when(usual, -F.col("best.order")).alias("form_n"))
     .write.parquet(f"{run}/near"))
    near = spark.read.parquet(f"{run}/near")
    roots = _roots(near.filter("form is not null"), run)
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
