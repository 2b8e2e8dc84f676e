"""Packing documents into padded batches through length buckets of least padding.

1. A grouped count gives the histogram of all document lengths. Texts of W words in total have
   at most about sqrt(2 W) different lengths, so it stays small.
2. Dynamic programming over the histogram chooses the bucket boundaries with the least padding.
3. Inside each bucket documents are numbered and cut into batches of ``budget`` padded words.

Null and empty texts have length 0 and fill batches of the smallest bucket. A document longer
than the budget is a batch of its own. An empty input gives an empty result. Repeated ids are documents of their own.
"""

from __future__ import annotations

from itertools import accumulate
from math import inf

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.source_mix import word_count
from quarry.session import new_run_dir
from quarry.sources.files import read_table

DOCS_PER_RUN = 50_000


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bucket boundaries, taken from ``lengths`` (ascending), that need the least padding."""
    n, lengths = len(lengths), lengths.tolist()
    docs = [0, *accumulate(counts.tolist())]
    cost, cuts = [0] + [inf] * n, []
    # cost[j]: least padded size of the first j lengths; a bucket i..j pads all of its documents to lengths[j-1].
    # For each i that is a line over the padded length, so only the lower hull of the lines is searched.
    for _ in range(min(buckets, n)):
        new, cut, hull, at = [0], [0], [], 0
        for j, width in enumerate(lengths, 1):
            i = j - 1
            if cost[i] < inf:
                while len(hull) - at > 1 and ((cost[i] - cost[hull[-2]]) * (docs[hull[-1]] - docs[hull[-2]])
                                              <= (cost[hull[-1]] - cost[hull[-2]]) * (docs[i] - docs[hull[-2]])):
                    hull.pop()
                hull.append(i)
            while len(hull) - at > 1 and cost[hull[at + 1]] - docs[hull[at + 1]] * width < cost[hull[at]] - docs[hull[at]] * width:
                at += 1
            new.append(cost[hull[at]] + (docs[j] - docs[hull[at]]) * width)
            cut.append(hull[at])
        cost = new
        cuts.append(cut)
    bounds, j = [], n
    for cut in reversed(cuts):
        if j:
            bounds.append(lengths[j - 1])
            j = cut[j]
    return bounds[::-1]


def length_batches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", buckets: int = 16,
                   budget: int = 65_536, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: id, ``length`` in words, ``bucket``, ``padded_length``, ``batch``, ``slot``, ``keep``.

    Batches are numbered from 0 in each bucket, slots from 0 in each batch. ``keep`` names
    columns of the documents to carry along.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "length-batches")
    docs.select(F.col(id_col).alias("_id"), word_count(F.col(text_col)).alias("length"), *keep).write.parquet(f"{run}/lengths")
    lengths = spark.read.parquet(f"{run}/lengths")
    histogram = sorted(map(tuple, lengths.groupBy("length").count().collect()))
    bounds = best_boundaries(*map(np.array, zip(*histogram, strict=True)), buckets) if histogram else [0]

    bucket = F.aggregate(F.array(*map(F.lit, bounds)), F.lit(0), lambda n, b: n + (b < F.col("length")).cast("int"))
    runs = max(1, sum(n for _, n in histogram) // DOCS_PER_RUN)
    placed = (lengths.withColumn("bucket", bucket).withColumn("_run", F.pmod(F.xxhash64("_id"), F.lit(runs)))
              .withColumn("padded_length", F.element_at(F.array(*[F.lit(b).cast("long") for b in bounds]), F.col("bucket") + 1)))
    earlier = placed.groupBy("bucket", "_run").agg(F.count("*").alias("_docs"))
    earlier = earlier.withColumn("_before", F.sum("_docs").over(Window.partitionBy("bucket").orderBy("_run")) - F.col("_docs"))
    number = F.row_number().over(Window.partitionBy("bucket", "_run").orderBy("_id", "length")) - 1 + F.col("_before")
    room = F.greatest(F.lit(1), F.floor(F.lit(budget) / F.greatest("padded_length", F.lit(1))))
    return (placed.join(earlier.drop("_docs"), ["bucket", "_run"]).withColumn("_number", number)
            .select(F.col("_id").alias(id_col), "length", "bucket", "padded_length",
                    F.floor(F.col("_number") / room).alias("batch"), F.pmod("_number", room).alias("slot"), *keep))


def run_length_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place every document in a padded batch of 65,536 words, in 16 length buckets."""
    return length_batches(read_table(spark, source_dir, "documents"))
