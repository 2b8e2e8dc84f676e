"""Exact top-k search by inner product with columnar branch and bound.

All vectors pass by each group of queries, turned into vertical layout, one dimension after another.
The products are summed a few dimensions at a time. After each step the mass that is still to
come bounds every candidate's final score (Cauchy-Schwarz on the remaining dimensions), and
candidates that cannot reach any query's current k-th score are compacted away. That score is the
best of all vectors met before, so later ones are left early. No result depends on the bounds.

Vectors that are null, empty or hold null or non-finite components take no part. Ids must be
distinct and vectors of one length. Fewer than k candidates give as many results.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.vector_blocks import FOUND, best_of_each, deal_parts, matrix, ranked, search_parts, usable_vectors
from quarry.session import new_run_dir
from quarry.sources.files import read_table

GROUP, AT_ONCE, COLUMNS, DIMENSIONS = 16_384, 64, 1024, 16


def remaining_mass(vectors: np.ndarray) -> np.ndarray:
    """Norm of each vector's dimensions from every step on; a row per step."""
    squares = np.cumsum(vectors[:, ::-1] ** 2, axis=1)[:, ::-1]
    return np.sqrt(squares[:, ::DIMENSIONS]).T


class _Queries:
    """Some queries and the ``k`` best candidates met so far, as (query number, id, score)."""

    def __init__(self, rows: pa.Table, k: int):
        self.k, self.ids, self.vectors = k, rows["id"].to_numpy(), matrix(rows["vector"])
        self.ahead = remaining_mass(self.vectors)
        self.best = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0)
        self.floor = np.full(len(self.ids), -np.inf)

    def meet(self, rows: pa.RecordBatch) -> None:
        ids, vectors = rows["id"].to_numpy(), matrix(rows["vector"])
        columns, ahead = np.ascontiguousarray(vectors.T), remaining_mass(vectors)
        alive, score = np.arange(len(ids)), np.zeros((len(self.ids), len(ids)))
        for step, at in enumerate(range(0, len(columns), DIMENSIONS)):
            if at and np.isfinite(self.floor).all():
                reach = score + np.outer(self.ahead[step], ahead[step, alive]) * (1 + 1e-9)
                keep = (reach >= self.floor[:, None]).any(axis=0)
                alive, score = alive[keep], score[:, keep]
            score += self.vectors[:, at:at + DIMENSIONS] @ columns[at:at + DIMENSIONS, alive]
        q, c = np.nonzero((score >= self.floor[:, None]) & (self.ids[:, None] != ids[alive]))
        if not len(q):
            return
        best = tuple(np.concatenate(x) for x in zip(self.best, (q, ids[alive[c]], score[q, c]), strict=True))
        kept = best_of_each(*best, self.k)
        self.best = tuple(x[kept] for x in best)
        full = np.bincount(self.best[0], minlength=len(self.ids)) >= self.k
        lowest = np.full(len(self.ids), np.inf)
        np.minimum.at(lowest, self.best[0], self.best[2])
        self.floor = np.where(full, lowest, -np.inf)

    def results(self) -> pa.RecordBatch:
        query, found, score = self.best
        return pa.RecordBatch.from_arrays([pa.array(self.ids[query]), pa.array(found), pa.array(score.astype(np.int64))],
                                          ["query_id", "vec_id", "score"])


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                vector_col: str = "embedding", scale: int = 64) -> DataFrame:
    """For each row with ``is_query``, its ``k`` highest integer inner products with all other rows.

    ``is_query`` is a condition on the id. Components are turned into floor(``scale`` * x); sums must stay below 2**53. Returns
    ``query_id``, ``rank`` (from 1, ties to the smaller id), ``vec_id`` and ``score``.
    """
    spark, path = vectors.sparkSession, f"{new_run_dir(vectors.sparkSession, 'exact-search')}/levels"
    levels = F.transform("vector", lambda x: F.floor(x * scale).cast("double"))
    usable_vectors(vectors, id_col, vector_col).select("id", levels.alias("vector")).write.parquet(path)
    rows = spark.read.parquet(path)
    asked = rows.withColumnRenamed("id", id_col).filter(is_query).withColumnRenamed(id_col, "id")
    start = lambda queries: [_Queries(queries.slice(i, AT_ONCE), k) for i in range(0, len(queries), AT_ONCE)]
    return ranked(deal_parts(asked, rows, asked.count(), GROUP).mapInArrow(search_parts(start, COLUMNS), FOUND.format("long")), k)


def run_exact_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 highest integer scores of every 20th vector against all others."""
    return exact_top_k(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0)
