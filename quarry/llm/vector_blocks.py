"""Vector searches as streams: groups of queries stay in a task while the vectors pass by.

Every comparison is a matrix product inside a task. Each query keeps its best rows and leaves the
task once, so the rows that move follow the queries and the vectors, not their pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 8192
FOUND = "query_id long, vec_id long, score {}"


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows (id, vector of doubles) without null ids, null vectors and null or non-finite components."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return df.filter(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & finite).select(
        F.col(id_col).cast("long").alias("id"), vector.alias("vector"))


def best_of_each(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores of each query, ties to smaller ids."""
    order = np.lexsort((ids, -scores, query))
    ordered = query[order]
    first = np.searchsorted(ordered, ordered)
    return order[np.arange(len(order)) - first < k]


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each query over all blocks, numbered from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column as a matrix with a row per vector."""
    whole = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return whole.flatten().to_numpy().reshape(len(whole), -1)


def search_parts(start: Callable[[pa.Table], list], at_once: int = 10_000):
    """A task that streams vectors past queries, part by part, and returns each query's result once.

    Rows come sorted by ``part``, queries before vectors (``is_row``). ``start`` turns the queries of
    a part into searches with ``meet(batch)`` and ``results()``; these hold the best rows met so far,
    so memory follows the queries of one part, however many vectors pass.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, waiting, searches = None, [], []
        for batch in batches:
            parts, is_row = batch["part"].to_numpy(), batch["is_row"].to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(parts) != 0) | (np.diff(is_row.astype(int)) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(parts)], strict=True):
                if parts[a] != part:
                    yield from (search.results() for search in searches)
                    part, waiting, searches = parts[a], [], []
                if not is_row[a]:
                    waiting.append(batch.slice(a, b - a))
                    continue
                if waiting:
                    searches, waiting = start(pa.Table.from_batches(waiting)), []
                for at in range(a, b, at_once) if searches else ():
                    for search in searches:
                        search.meet(batch.slice(at, min(at_once, b - at)))
        yield from (search.results() for search in searches)
    return run


def deal_parts(queries: DataFrame, rows: DataFrame, count: int, group: int, order: Sequence[Column | str] = (),
               shards: int = 16) -> DataFrame:
    """Bring all ``rows`` past each group of ``queries``, as ``search_parts`` reads them.

    The ``count`` queries are dealt to groups of about ``group`` and the rows to ``shards`` parts per
    group, by hashes of their ``id``. Rows pass in the given order.
    """
    groups = max(1, -(-count // group))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    asked = (queries.withColumn("shard", every(shards)).withColumn("part", F.pmod(F.xxhash64("id"), F.lit(groups)) * shards + F.col("shard"))
             .drop("shard").withColumn("is_row", F.lit(False)))
    met = (rows.withColumn("group", every(groups)).withColumn("part", F.col("group") * shards + F.pmod(F.xxhash64("id"), F.lit(shards)))
           .drop("group").withColumn("is_row", F.lit(True)))
    return (asked.unionByName(met, allowMissingColumns=True).repartition(groups * shards, "part")
            .sortWithinPartitions("part", "is_row", *order))
