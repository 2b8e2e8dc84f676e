"""Approximate nearest neighbours by largest inner product, with balanced posting lists.

1. Centroids are fitted on a bounded sample of vectors. An added component makes all vectors
   equally long, so that the largest inner product is the smallest distance.
2. Every vector is stored in the list of its nearest centroid and, near a boundary, in those of
   up to ``replicas`` centroids that are almost as near.
3. Centroids are searched by a neighbour graph held in memory; a query reads the lists whose
   centroid is at most ``reach`` times as far as the nearest one. Where the nearest list is too
   short for k results, the distance that counts is that within which the lists hold enough
   different vectors, so every query gets k results if there are as many candidates.
4. Lists are dealt to parts, near ones together and long ones over several. A query goes once to
   each part that holds lists it reads; there the lists pass by, the query keeps its k best and
   leaves the task once. Scores are exact, in double precision.

The sample fits the centroids only: every vector is indexed and can be found. Zero, null and
empty vectors and those with null or non-finite components take no part. Ids must be distinct
and vectors of one length. Fewer than k candidates give as many results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.vector_blocks import BLOCK, FOUND, best_of_each, matrix, ranked, search_parts, usable_vectors
from quarry.session import new_run_dir
from quarry.sources.files import read_table

SAMPLE, LIST_SIZE, MOST_CENTROIDS = 50_000, 500, 4096


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum(0, (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T)


def fit_centroids(sample: np.ndarray, count: int, rounds: int = 8, seed: int = 11) -> np.ndarray:
    """Balanced k-means: crowded centroids are moved away from by a penalty on their size."""
    rng = np.random.default_rng(seed)
    centroids = sample[rng.choice(len(sample), count, replace=False)]
    penalty = np.zeros(count)
    for _ in range(rounds):
        own = np.concatenate([np.argmin(squared_distances(sample[i:i + BLOCK], centroids) + penalty, axis=1)
                              for i in range(0, len(sample), BLOCK)])
        sizes = np.bincount(own, minlength=count)
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, sample)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
        spread = squared_distances(sample[:1000], centroids).min(axis=1).mean()
        penalty = 0.1 * spread * (sizes / max(1.0, sizes.mean()) - 1).clip(-1, 3)
    return centroids


class CentroidGraph:
    """Nearest centroids through links between neighbouring ones, for many points at once."""

    def __init__(self, centroids: np.ndarray, links: int = 16):
        self.centroids = centroids
        near = np.argsort(squared_distances(centroids, centroids), axis=1)[:, 1:links + 1]
        far = np.random.default_rng(5).integers(0, len(centroids), (len(centroids), 4))
        self.links = np.concatenate((near, far), axis=1)

    def search(self, points: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(point, centroid, distance) for all centroids met within ``reach`` times the nearest distance.

        The search spreads from the entry points over the links of every centroid in reach.
        """
        n, count = len(points), len(self.centroids)
        seen = np.zeros((n, count), dtype=bool)
        distance = np.full((n, count), np.inf)
        entries = np.linspace(0, count - 1, min(count, 32)).astype(np.int64)
        row, column = np.repeat(np.arange(n), len(entries)), np.tile(entries, n)
        while len(row):
            seen[row, column] = True
            gap = points[row] - self.centroids[column]
            distance[row, column] = np.sqrt(np.einsum("ij,ij->i", gap, gap))
            limit = distance.min(axis=1) * reach
            fresh = distance[row, column] <= np.maximum(limit, np.partition(distance, min(7, count - 1), axis=1)[:, min(7, count - 1)])[row]
            pairs = np.unique(np.repeat(row[fresh], self.links.shape[1]) * count + self.links[column[fresh]].reshape(-1))
            row, column = pairs // count, pairs % count
            new = ~seen[row, column]
            row, column = row[new], column[new]
        row, column = np.nonzero(distance <= distance.min(axis=1)[:, None] * reach)
        return row, column, distance[row, column]

    def search_holding(self, points: np.ndarray, reach: float, held: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """(point, centroid) as in ``search``, widened until the centroids hold ``least`` vectors or are all there are.

        ``held`` counts the vectors of each centroid, every vector once.
        """
        row, column, distance = self.search(points, reach)
        nearest = column[best_of_each(row, column, -distance, 1)]
        short = np.flatnonzero(held[nearest] < least)
        if not len(short):
            return row, column
        gaps = np.sqrt(squared_distances(points[short], self.centroids))
        order = np.argsort(gaps, axis=1, kind="stable")
        last = np.minimum((np.cumsum(held[order], axis=1) < least).sum(axis=1), len(held) - 1)
        limit = gaps[np.arange(len(short)), order[np.arange(len(short)), last]] * reach
        more, wider = np.nonzero(gaps <= limit[:, None])
        kept = ~np.isin(row, short)
        return np.concatenate((row[kept], short[more])), np.concatenate((column[kept], wider))


def _by_list(graph: CentroidGraph, place):
    """Map (id, vector) to a row per list; ``place`` gives (row, list, whether it is the row's first list)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                row, column, first = place(graph, np.array(part["vector"].tolist()))
                yield pd.DataFrame({"id": part["id"].to_numpy()[row], "vector": part["vector"].to_numpy()[row],
                                    "list": column, "first": first})
    return run


def _stored_in(longest: float, boundary: float, replicas: int):
    """Lists that store a vector, the nearest first."""
    def place(graph: CentroidGraph, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        added = np.sqrt(np.maximum(0, longest - (points * points).sum(axis=1)))
        row, column, distance = graph.search(np.column_stack((points, added)), boundary)
        kept = best_of_each(row, column, -distance, replicas)
        return row[kept], column[kept], np.diff(row[kept], prepend=-1) > 0
    return place


def _read_by(longest: float, reach: float, held: np.ndarray, least: int):
    """Lists that a query reads; its added component is 0."""
    def place(graph: CentroidGraph, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        points = points * np.sqrt(longest / (points * points).sum(axis=1))[:, None]
        row, column = graph.search_holding(np.column_stack((points, np.zeros(len(points)))), reach, held, least)
        return row, column, np.zeros(len(row), dtype=bool)
    return place


class _Queries:
    """Queries of one part with the lists they read and the best rows met so far."""

    def __init__(self, rows: pa.Table, k: int):
        self.k, self.ids, self.vectors = k, rows["id"].to_numpy(), matrix(rows["vector"])
        lists = rows["lists"].combine_chunks()
        readers = np.repeat(np.arange(len(self.ids)), np.diff(lists.offsets.to_numpy()))
        order = np.argsort(lists.flatten().to_numpy(), kind="stable")
        self.lists, self.readers = lists.flatten().to_numpy()[order], readers[order]
        self.floor = np.full(len(self.ids), -np.inf)
        self.best = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0)

    def meet(self, rows: pa.RecordBatch) -> None:
        lists = rows["list"].to_numpy()
        cuts = np.flatnonzero(np.diff(lists)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(lists)], strict=True):
            asked = self.readers[slice(*np.searchsorted(self.lists, [lists[a], lists[a] + 1]))]
            if len(asked):
                self._score(asked, rows["id"].to_numpy()[a:b], matrix(rows["vector"].slice(a, b - a)))

    def _score(self, asked: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        rough = self.vectors[asked] @ vectors.T
        # Rough sums only choose candidates; they are off by rounding.
        slack = 1e-12 * np.abs(rough).max(axis=1)
        few = min(self.k, len(ids) - 1)
        best_here = -np.partition(-rough, few, axis=1)[:, few]  # one more than k, as the query may be among them
        near = (rough >= (np.maximum(self.floor[asked], best_here) - slack)[:, None]) & (self.ids[asked][:, None] != ids)
        q, row = np.nonzero(near)
        # Summed in one fixed order, so that equal vectors have equal scores.
        score = np.concatenate([np.einsum("ij,ij->i", self.vectors[asked[q[i:i + 50_000]]], vectors[row[i:i + 50_000]])
                                for i in range(0, len(q), 50_000)] or [np.zeros(0)])
        query, found, score = (np.concatenate(x) for x in zip(self.best, (asked[q], ids[row], score), strict=True))
        _, once = np.unique(np.column_stack((query, found)), axis=0, return_index=True)  # boundary vectors lie in several lists
        kept = once[best_of_each(query[once], found[once], score[once], self.k)]
        self.best = query[kept], found[kept], score[kept]
        full = np.bincount(self.best[0], minlength=len(self.ids)) >= self.k
        lowest = np.full(len(self.ids), np.inf)
        np.minimum.at(lowest, self.best[0], self.best[2])
        self.floor = np.where(full, lowest, -np.inf)

    def results(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(self.ids[self.best[0]]), *map(pa.array, self.best[1:])], ["query_id", "vec_id", "score"])


def deal_lists(centroids: np.ndarray, sizes: np.ndarray, parts: int) -> list[list[int]]:
    """The parts that hold each list: near lists share one, a list above a part's even share has several.

    A part holds a few lists' worth at least: scattered further, each query would return from more tasks.
    """
    order = np.argmin(squared_distances(centroids, fit_centroids(centroids, max(1, min(parts, len(centroids))))), axis=1)
    share, at, dealt = max(4.0 * LIST_SIZE, sizes.sum() / parts), 0.0, [[] for _ in sizes]
    for k in np.argsort(order, kind="stable"):
        first, at = at, at + sizes[k] / share
        dealt[k] = list(range(min(int(first), parts - 1), min(int(np.ceil(max(at, first + 1e-9))), parts))) or [parts - 1]
        if sizes[k] <= share:
            dealt[k] = dealt[k][:1]
    return dealt


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding", replicas: int = 4, boundary: float = 1.05,
                       reach: float = 1.1, sample: int = SAMPLE) -> DataFrame:
    """For each row with ``is_query``, the ``k`` nearest other rows found, by largest inner product.

    Returns ``query_id``, ``rank`` (from 1, ties to the smaller id), ``vec_id`` and ``score``.
    """
    spark = vectors.sparkSession
    run = new_run_dir(spark, "posting-lists")
    moving = lambda df: usable_vectors(df, id_col, vector_col).filter(F.exists("vector", lambda x: x != 0))
    rows = moving(vectors)
    norm = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    total, longest = rows.agg(F.count("*"), F.max(norm)).first()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    fitted = np.array([r.vector for r in rows.orderBy(F.xxhash64("id")).limit(sample).select("vector").collect()])
    fitted = np.column_stack((fitted, np.sqrt(np.maximum(0, longest - (fitted ** 2).sum(axis=1)))))
    graph = CentroidGraph(fit_centroids(fitted, min(MOST_CENTROIDS, len(fitted), max(1, total // LIST_SIZE))))

    def lists(source: DataFrame, place) -> DataFrame:
        return source.mapInPandas(_by_list(graph, place), "id long, vector array<double>, list long, first boolean")

    lists(rows, _stored_in(longest, boundary, replicas)).write.parquet(f"{run}/lists")
    stored = spark.read.parquet(f"{run}/lists")
    sizes, held = np.zeros((2, len(graph.centroids)), dtype=np.int64)
    for r in stored.groupBy("list").agg(F.count("*").alias("n"), F.count_if("first").alias("once")).collect():  # a row per centroid
        sizes[r.list], held[r.list] = r.n, r.once
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = F.broadcast(spark.createDataFrame(list(enumerate(deal_lists(graph.centroids, sizes, parts))), "list long, parts array<int>"))
    # One more than k, as a query may find itself.
    asked = (lists(moving(vectors.filter(is_query)), _read_by(longest, reach, held, k + 1)).join(dealt, "list")
             .select("id", "vector", "list", F.explode("parts").alias("part")).groupBy("part", "id")
             .agg(F.any_value("vector").alias("vector"), F.collect_list("list").alias("lists")))
    spread = stored.join(dealt, "list").withColumn("part", F.get("parts", F.pmod(F.xxhash64("id"), F.size("parts")).cast("int")))
    both = (asked.withColumns({"list": F.lit(None).cast("long"), "is_row": F.lit(False)})
            .unionByName(spread.select("part", "id", "vector", "list", F.lit(None).cast("array<long>").alias("lists"), F.lit(True).alias("is_row"))))
    found = (both.repartition(parts, "part").sortWithinPartitions("part", "is_row", "list")
             .mapInArrow(search_parts(lambda queries: [_Queries(queries, k)]), FOUND.format("double")))
    return ranked(found.dropDuplicates(["query_id", "vec_id"]), k)


def run_nearest_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest found for every 20th vector among all others."""
    return nearest_neighbours(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0)
