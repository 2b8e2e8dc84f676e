"""Hard negatives: for an anchor and each of its positives, the closest rows of another label.

1. Every vector is stored with its angles to a few reference directions.
2. By the triangle inequality, the angles of an anchor and of a run of rows to one direction bound
   the angle between them. Times the norms, and widened for rounding, that bounds their score.
3. Rows stream past groups of anchors in runs of like label and angle. An anchor skips a run whose
   bounds miss the scores it still looks for; only the others are scored, in exact integers.
4. A task keeps the best rows per anchor and returns them once, so its output follows the anchors.

Rows with a null id or label, a null or empty vector or a null or non-finite component take no part.
Of rows with one id, the one with the greatest label and vector counts. Vectors have one length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.vector_blocks import best_of_each, deal_parts, matrix, search_parts
from quarry.session import new_run_dir

DIRECTIONS, RUN_ROWS, GROUP, SCORED_AT_ONCE = 8, 256, 8192, 1024
STORED = "id long, label long, vector array<double>, angles array<double>"
FOUND = "anchor_id long, mark long, id long, score long"
ROUNDING = 1e-7  # radians; an arc cosine near 0 or pi is off by up to the root of the machine precision


def angles_to(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Angles in radians, a column per unit direction; a right angle for zero vectors."""
    norms = np.sqrt((vectors ** 2).sum(axis=1))[:, None]
    return np.arccos(np.divide(vectors @ directions.T, norms, out=np.zeros((len(vectors), len(directions))), where=norms > 0).clip(-1, 1))


def spread_directions(sample: np.ndarray) -> np.ndarray:
    """Unit directions far from each other: each next one has the largest angle to those chosen."""
    sample = sample[(sample != 0).any(axis=1)]
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    sample = sample / np.sqrt((sample ** 2).sum(axis=1))[:, None]
    chosen = [0]
    while len(chosen) < min(DIRECTIONS, len(sample)):
        chosen.append(int(np.argmin(np.abs(sample @ sample[chosen].T).max(axis=1))))
    return sample[chosen]


def score_bounds(anchor_angles: np.ndarray, anchor_norms: np.ndarray, low_angles: np.ndarray, high_angles: np.ndarray,
                 low_norm: float, high_norm: float) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each anchor with any row of a run."""
    least = np.maximum(anchor_angles - high_angles, low_angles - anchor_angles).max(axis=1) - ROUNDING
    near, far = anchor_angles + low_angles, anchor_angles + high_angles
    most = np.where(far <= np.pi, far, np.where(near >= np.pi, 2 * np.pi - near, np.pi)).min(axis=1) + ROUNDING
    top, bottom = np.cos(least.clip(0, np.pi)), np.cos(most.clip(0, np.pi))
    pad = 1 + 1e-9 * anchor_norms * high_norm
    return (anchor_norms * bottom * np.where(bottom < 0, high_norm, low_norm) - pad,
            anchor_norms * top * np.where(top < 0, low_norm, high_norm) + pad)


class _Anchors:
    """Some anchors with the score windows they look for, and the best rows met so far."""

    def __init__(self, rows: pa.Table, k: int, same_label: bool):
        self.k, self.same_label = k, same_label
        self.ids, self.labels, self.vectors, self.angles = _arrays(rows)
        self.norms = np.sqrt((self.vectors ** 2).sum(axis=1))
        windows = rows["windows"].combine_chunks()
        self.anchor = np.repeat(np.arange(len(self.ids)), np.diff(windows.offsets.to_numpy()))
        self.mark, self.low, self.high = (windows.flatten().field(k).to_numpy() for k in range(3))
        self.floor = self.low.astype(float)
        self.best = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0)

    def meet(self, rows: pa.RecordBatch) -> None:
        """Score one run of rows where it can still matter."""
        ids, labels, vectors, angles = _arrays(rows)
        norms = np.sqrt((vectors ** 2).sum(axis=1))
        least, most = score_bounds(self.angles, self.norms, angles.min(axis=0), angles.max(axis=0), norms.min(), norms.max())
        window = np.flatnonzero((most[self.anchor] >= self.floor) & (least[self.anchor] <= self.high))
        asked, place = np.unique(self.anchor[window], return_inverse=True)
        fits = (self.labels[asked][:, None] == labels) == self.same_label
        fits &= self.ids[asked][:, None] != ids
        score = np.where(fits, self.vectors[asked] @ vectors.T, -np.inf)[place]
        w, row = np.nonzero((score >= self.floor[window][:, None]) & (score <= self.high[window][:, None]))
        if not len(w):
            return
        best = tuple(np.concatenate(x) for x in zip(self.best, (window[w], ids[row], score[w, row]), strict=True))
        kept = best_of_each(*best, self.k)
        self.best = tuple(x[kept] for x in best)
        full = np.bincount(self.best[0], minlength=len(self.low)) >= self.k
        lowest = np.full(len(self.low), np.inf)
        np.minimum.at(lowest, self.best[0], self.best[2])
        self.floor = np.where(full, lowest, self.low)

    def results(self) -> pa.RecordBatch:
        window, ids, score = self.best
        return pa.RecordBatch.from_arrays([pa.array(self.ids[self.anchor[window]]), pa.array(self.mark[window]), pa.array(ids),
                                           pa.array(score.astype(np.int64))], ["anchor_id", "mark", "id", "score"])


def _arrays(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, ...]:
    return rows["id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["vector"]), matrix(rows["angles"])


def _search(k: int, same_label: bool):
    return search_parts(lambda anchors: [_Anchors(anchors.slice(i, SCORED_AT_ONCE), k, same_label)
                                         for i in range(0, len(anchors), SCORED_AT_ONCE)], RUN_ROWS)


def _best_rows(rows: DataFrame, anchors: DataFrame, count: int, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows of every window of the ``count`` anchors, ranked from 1 as ``rank``."""
    nearest = (F.array_position("angles", F.array_min("angles")), F.array_min("angles"))
    found = deal_parts(anchors, rows, count, GROUP, ("label", *nearest)).mapInArrow(_search(k, same_label), FOUND)
    order = Window.partitionBy("anchor_id", "mark").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least_percent: int = 30,
                   most_percent: int = 90, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   scale: int = 256) -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    An anchor's positives are its highest-scoring rows of its own label. A negative has another
    label and scores between ``least_percent`` and ``most_percent`` of the positive; nearer ones are
    likely mislabelled. Higher scores come first, ties by smaller id. Scores are inner products of
    floor(``scale`` * x) and must stay below 2**53. ``is_anchor`` is a condition on the id.
    """
    spark, run = vectors.sparkSession, new_run_dir(vectors.sparkSession, "hard-negatives")
    levels = F.transform(F.col(vector_col).cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    finite = F.forall(F.col(vector_col), lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    usable = (vectors.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(vector_col) > 0) & finite)
              .select(F.col(id_col).cast("long").alias("id"), F.struct(F.col(label_col).cast("long").alias("label"), levels.alias("vector")).alias("_row"))
              .groupBy("id").agg(F.max("_row").alias("_row")).select("id", "_row.label", "_row.vector"))
    sample = np.array([r.vector for r in usable.orderBy(F.xxhash64("id")).limit(1000).select("vector").collect()])
    if not len(sample):
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    directions = spread_directions(sample)

    def with_angles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            angles = angles_to(matrix(batch["vector"]), directions)
            lists = pa.ListArray.from_arrays(np.arange(0, angles.size + 1, angles.shape[1], dtype=np.int32), angles.reshape(-1))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["id", "label", "vector", "angles"])

    usable.mapInArrow(with_angles, STORED).write.parquet(f"{run}/rows")
    rows = spark.read.parquet(f"{run}/rows")
    anchors = rows.withColumnRenamed("id", id_col).filter(is_anchor).withColumnRenamed(id_col, "id")
    count = anchors.count()
    window = lambda mark, low, high: F.struct(mark.cast("long").alias("mark"), low.cast("long").alias("low"), high.cast("long").alias("high"))
    anything = F.array(window(F.lit(0), F.lit(-(1 << 53)), F.lit(1 << 53)))
    (_best_rows(rows, anchors.withColumn("windows", anything), count, positives, True)
     .select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).write.parquet(f"{run}/positives"))
    pairs = spark.read.parquet(f"{run}/positives")
    # A negative score has no other score between its percentages.
    wanted = (pairs.filter("positive_score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(window(
        F.col("positive_id"), F.expr(f"({least_percent} * positive_score + 99) div 100"), F.expr(f"{most_percent} * positive_score div 100"))).alias("windows")))
    found = _best_rows(rows, anchors.join(wanted, "id"), count, negatives, False)
    return (found.select("anchor_id", F.col("mark").alias("positive_id"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
            .join(pairs, ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
