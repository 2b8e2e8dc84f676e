"""Ranked text search over posts with an inverted index and BM25 scores.

The index is a set of segments. Each lists, for some thousand texts, the texts that hold a term and how
often. Segments are dealt to parts that fit a task, and every part is searched on its own, so only the
best hits of each part leave a task, never the scores of all texts that share a term with a search.

Within a part a search first looks up its most telling terms only. Once ten texts score more on these
than all its other terms together could add, no text without a telling term can rank; the others' share
is then added for the texts still in question alone. So the long lists of common words are matched with
a few texts, not with every search. Searches that stay open look up more terms, in the end all.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.forum import DUPLICATE_LINK
from quarry.session import new_run_dir
from quarry.sources.files import read_table

TERM, BETWEEN, MARKUP = r"[\p{L}\p{M}\p{N}]+", r"[^\p{L}\p{M}\p{N}]+", "<[^>]*>"
LOOKED_UP = (2, 6, None)  # terms per search in each round; None is all
ROUNDING = 2e-6
PART, GROUP = 4_000_000, 200_000  # pairs of term and text in a part of the index; searches that pass it in one task
SEGMENT = "place int, texts long, pairs long, holders binary, times binary, ids array<long>, sizes array<int>, terms array<string>, held array<int>"


def terms(text: Column) -> Column:
    """Lower-cased runs of letters, marks and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0))


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers from 0 in the smallest type that holds them all."""
    return numbers.astype(np.min_scalar_type(numbers.max(initial=0))).tobytes()


def _unpacked(packed: bytes, count: int) -> np.ndarray:
    return np.frombuffer(packed, f"u{len(packed) // max(1, count) or 1}").astype(np.int64)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One segment per batch of rows (id, texts, terms), terms with blanks between: each term is ``held`` by so many ``holders``, places in ``ids``."""
    for place, batch in enumerate(batches, TaskContext.get().partitionId()):
        split, n = pc.split_pattern(batch["terms"], " "), len(batch)
        filled = pc.not_equal(split.flatten(), "")
        words, text = split.flatten().filter(filled).dictionary_encode(), pc.list_parent_indices(split).filter(filled).to_numpy()
        pairs, times = np.unique(words.indices.to_numpy().astype(np.int64) * n + text, return_counts=True)
        lists = {"ids": batch["id"].cast(pa.int64()), "sizes": pa.array(np.bincount(text, minlength=n), pa.int32()), "terms": words.dictionary,
                 "held": pa.array(np.bincount(pairs // n, minlength=len(words.dictionary)), pa.int32())}
        single = {"place": pa.array([place], pa.int32()), "texts": pa.array([pc.sum(batch["texts"]).as_py()], pa.int64()),
                  "pairs": pa.array([len(pairs)], pa.int64()), "holders": pa.array([_packed(pairs % n)]), "times": pa.array([_packed(times)])}
        yield pa.RecordBatch.from_pydict(single | {name: pa.ListArray.from_arrays([0, len(x)], x) for name, x in lists.items()})


def text_index(texts: DataFrame, path: str) -> DataFrame:
    """Index rows (id, text): store and return the segments. Texts with the same id count as one text."""
    spark = texts.sparkSession
    texts.groupBy(F.col("id").alias("_id")).count().filter("count > 1").write.parquet(f"{path}/repeated")
    repeated = spark.read.parquet(f"{path}/repeated")
    same = F.col("id").eqNullSafe(F.col("_id"))
    single = texts.join(repeated, same, "left_anti").select("id", F.lit(1).cast("long").alias("texts"), "text")
    joined = (texts.join(repeated, same, "left_semi").groupBy("id")
              .agg(F.count(F.lit(1)).alias("texts"), F.concat_ws(" ", F.collect_list("text")).alias("text")))
    (single.unionByName(joined).select("id", "texts", F.regexp_replace(F.lower("text"), BETWEEN, " ").alias("terms"))
     .mapInArrow(_segments, SEGMENT).write.parquet(f"{path}/index"))
    return spark.read.parquet(f"{path}/index")


class _Part:
    """Some segments as one index: per term its texts and their gains, but for the term's rarity."""

    def __init__(self, segments: pa.Table, mean: float):
        flat = {name: pc.list_flatten(segments[name]).combine_chunks() for name in ("ids", "sizes", "terms", "held")}
        words, held = flat["terms"].dictionary_encode(), flat["held"].to_numpy()
        self.ids, self.words = flat["ids"].fill_null(0).to_numpy(), words.dictionary
        before = np.cumsum([0, *pc.list_value_length(segments["ids"]).to_pylist()])
        packed = list(zip(*(segments[name].to_pylist() for name in ("pairs", "holders", "times")), strict=True))
        holders = np.concatenate([_unpacked(x, count) + start for (count, x, _), start in zip(packed, before[:-1], strict=True)])
        times = np.concatenate([_unpacked(x, count) for count, _, x in packed])
        term = np.repeat(words.indices.to_numpy(), held)
        order = np.argsort(term, kind="stable")
        self.holders, times = holders[order], times[order]
        self.gains = 2.2 * times / (times + 0.3 + 0.9 / mean * flat["sizes"].to_numpy()[self.holders])
        self.starts = np.searchsorted(term[order], np.arange(len(self.words) + 1))
        self.most = np.maximum.reduceat(self.gains, self.starts[:-1])
        self.gains *= flat["ids"].is_valid().to_numpy(zero_copy_only=False)[self.holders]  # a text without an id is no hit

    def search(self, asked: pa.RecordBatch, k: int, rounds: tuple) -> pa.RecordBatch:
        """The ``k`` best texts of the part for each row (search_id, words, rarities)."""
        word, row = pc.index_in(asked["words"].flatten(), self.words), pc.list_parent_indices(asked["words"]).to_numpy()
        here = word.is_valid().to_numpy(zero_copy_only=False)
        word, row, searches = word.fill_null(0).to_numpy()[here], row[here], asked["search_id"].to_numpy()
        rarity = np.zeros(len(self.words))
        rarity[word] = asked["rarities"].flatten().to_numpy()[here]
        self.added, most = self.gains * np.repeat(rarity, np.diff(self.starts)), self.most * rarity
        order = np.lexsort((-most[word], row))
        word, row = word[order], row[order]
        first = np.flatnonzero(np.diff(row, prepend=-1))
        found = [(np.zeros(0, "int64"), np.zeros(0))] + [
            self._best(searches[row[a]], word[a:b], most[word[a:b]], k, rounds) for a, b in itertools.pairwise([*first, len(row)])]
        ids, scores = (np.concatenate(x) for x in zip(*found, strict=True))
        whose = np.repeat(searches[row[first]], [len(x) for x, _ in found[1:]])
        return pa.RecordBatch.from_arrays([pa.array(whose), pa.array(ids), pa.array(scores)], ["search_id", "id", "score"])

    def _best(self, search: int, words: np.ndarray, most: np.ndarray, k: int, rounds: tuple) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores for terms given by number, most telling first, with the most that each adds to a score."""
        rest = [*np.cumsum(most[::-1])[::-1], 0.0]
        lists = [slice(a, b) for a, b in zip(self.starts[words].tolist(), self.starts[words + 1].tolist(), strict=True)]
        for upto in rounds:
            upto = len(words) if upto is None else min(upto, len(words))
            if upto < len(words) and rest[0] < 5 * rest[upto]:
                continue  # the other terms could add too much to leave them out
            scores = np.bincount(np.concatenate([self.holders[x] for x in lists[:upto]]), np.concatenate([self.added[x] for x in lists[:upto]]))
            # The texts of one term are distinct. Of its k + 1 best, at least k are not the search's own.
            some = [self.holders[x] for x in lists[:upto] if x.stop - x.start > k][:3]
            floor = max((np.partition(scores[x], -k - 1)[-k - 1] for x in some), default=0.0)
            if upto == len(words) or floor > rest[upto] + ROUNDING:
                break
        found = np.flatnonzero(scores > max(0.0, floor - rest[upto] - ROUNDING))
        found = found[self.ids[found] != search]
        reached = scores[found]
        for x in lists[upto:]:
            at = np.minimum(x.start + np.searchsorted(self.holders[x], found), x.stop - 1)
            reached += np.where(self.holders[at] == found, self.added[at], 0)
        ids, reached = self.ids[found], np.round(reached, 6)
        order = np.lexsort((ids, -reached))[:k]
        return ids[order], reached[order]


def _search_part(k: int, mean: float, rounds: tuple):
    """A task that gets the segments of one part, then searches (search_id, words, rarities), and returns the part's best hits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments, part = [], None
        for batch in batches:
            asks = batch["search_id"].is_valid()
            if pc.any(pc.invert(asks)).as_py():
                segments.append(batch.filter(pc.invert(asks)))
            asked = batch.filter(asks)
            if (not segments and part is None) or not len(asked):
                continue
            if part is None:
                part, segments = _Part(pa.Table.from_batches(segments), mean), []
            yield part.search(asked, k, rounds)
    return run


def search(searches: DataFrame, index: DataFrame, path: str, k: int = 10) -> DataFrame:
    """The ``k`` best texts per row (search_id, text): search_id, rank, id and score (six decimals).

    Ties go to the smaller id. A text with the search's own id is no hit, nor is one without any of its terms.
    """
    spark = searches.sparkSession
    total = lambda values: F.sum(F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x))
    n, size, pairs = (x or 0 for x in index.agg(F.sum("texts"), total("sizes"), F.sum("pairs")).first())
    held = (index.select(F.explode(F.arrays_zip("terms", "held")).alias("t")).groupBy(F.col("t.terms").alias("term"))
            .agg(F.sum("t.held").alias("n")))
    rarity = F.ln(1 + (F.lit(n) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    asked = searches.select("search_id", F.explode(terms(F.col("text"))).alias("term")).distinct().join(held, "term")
    (asked.groupBy("search_id").agg(F.collect_list(F.struct("term", rarity.alias("rarity"))).alias("t"))
     .select("search_id", F.col("t.term").alias("words"), F.col("t.rarity").alias("rarities")).write.parquet(f"{path}/asked"))
    asked = spark.read.parquet(f"{path}/asked")
    parts, groups = max(1, -(-pairs // PART)), max(1, -(-asked.count() // GROUP))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    passing = asked.withColumn("part", every(parts)).withColumn("part", (F.col("part") * groups + F.pmod(F.xxhash64("search_id"), F.lit(groups))).cast("int"))
    dealt = index.drop("texts").withColumn("group", every(groups)).select("*", (F.col("place") % parts * groups + F.col("group")).alias("part")).drop("group")
    hits = (dealt.unionByName(passing, allowMissingColumns=True).repartitionById(parts * groups, "part")
            .sortWithinPartitions(F.col("search_id").isNotNull()).mapInArrow(_search_part(k, size / max(1, n), LOOKED_UP), "search_id long, id long, score double"))
    order = Window.partitionBy("search_id").orderBy(F.desc("score"), "id")
    return hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("search_id", "rank", "id", "score")


def search_posts(posts: DataFrame, searches: DataFrame, k: int = 10) -> DataFrame:
    """Search titles and bodies, without markup, for each row (search_id, text)."""
    path = new_run_dir(posts.sparkSession, "search-posts")
    text = F.concat(F.coalesce("Title", F.lit("")), F.lit(" "), F.coalesce("Body", F.lit("")))
    index = text_index(posts.select(F.col("Id").alias("id"), F.regexp_replace(text, MARKUP, " ").alias("text")), path)
    return search(searches, index, path, k).withColumnRenamed("id", "post_id")


def duplicate_titles(posts: DataFrame, links: DataFrame) -> DataFrame:
    """The title of every question that is marked as a duplicate, as a search."""
    marked = links.filter(F.col("LinkTypeId") == DUPLICATE_LINK).select(F.col("PostId").alias("Id"))
    return posts.join(marked, "Id", "left_semi").select(F.col("Id").alias("search_id"), F.col("Title").alias("text"))


def run_search_posts(spark: SparkSession, source_dir: str, text: str | None = None, k: int = 10) -> DataFrame:
    """Search for ``text``, by default for the titles of all questions marked as duplicates."""
    posts = read_table(spark, source_dir, "forum_posts")
    searches = (duplicate_titles(posts, read_table(spark, source_dir, "post_links")) if text is None
                else spark.createDataFrame([(0, text)], "search_id long, text string"))
    return search_posts(posts, searches, k)


# The same result stated as SQL (DuckDB dialect), by scoring every post that shares a term.
SEARCH_POSTS_SQL = r"""
WITH t AS (SELECT Id, unnest(regexp_extract_all(lower(regexp_replace(coalesce(Title, '') || ' ' || coalesce(Body, ''), '<[^>]*>', ' ', 'g')),
                                                '[\p{L}\p{M}\p{N}]+')) AS term FROM forum_posts),
f AS (SELECT Id, term, count(*) AS f FROM t GROUP BY ALL),
l AS (SELECT Id, count(*) AS l FROM t GROUP BY Id),
n AS (SELECT term, count(*) AS n FROM f GROUP BY term),
a AS (SELECT count(*) AS posts, (SELECT count(*) FROM t) / count(*) AS mean FROM forum_posts),
q AS (SELECT DISTINCT Id, unnest(regexp_extract_all(lower(Title), '[\p{L}\p{M}\p{N}]+')) AS term FROM forum_posts
      WHERE Id IN (SELECT PostId FROM post_links WHERE LinkTypeId = 3)),
s AS (SELECT q.Id AS search_id, f.Id AS post_id,
             round(sum(ln(1 + (posts - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * l / mean)), 6) AS score
      FROM q JOIN f ON f.term = q.term AND f.Id <> q.Id JOIN n ON n.term = q.term JOIN l ON l.Id = f.Id, a GROUP BY ALL)
SELECT search_id, CAST(row_number() OVER w AS INTEGER) AS rank, post_id, score FROM s
WINDOW w AS (PARTITION BY search_id ORDER BY score DESC, post_id) QUALIFY row_number() OVER w <= 10
"""
