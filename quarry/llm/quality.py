"""Text quality by positive-unlabelled learning.

Trusted documents are positives; web text without a label is a mixture of good and bad. A small
network is fitted to the non-negative unbiased risk: the share of good text among the unlabelled
is taken off the risk of calling them bad, and that difference may not fall below zero. The
share (the class prior) is estimated from the labels of the training rows.

Scores use measures of the whole text only: letter case, symbols, digits, word lengths and
repetition. Null and empty texts have all measures at zero and are scored like any other row.
Fitting uses at most ``sample`` positives and as many unlabelled texts, chosen by a hash of
their ids; every document is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.near_duplicates import shingle_sets
from quarry.llm.textbuf import span_hashes, text_chunks, word_spans
from quarry.session import new_run_dir
from quarry.sources.files import read_table

MEASURES = ("upper", "symbols", "stops", "digits", "beyond_ascii", "word_length", "same_as_last", "new_triples", "bare_symbols", "log_words")


def text_measures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``MEASURES`` per document."""
    def share(flags: np.ndarray, total: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(flags)))
        return (sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(total, 1)

    starts, ends, first = word_spans(data, offsets)
    words = np.diff(first)
    visible = np.concatenate(([0], np.cumsum(ends - starts)))
    size = visible[first[1:]] - visible[first[:-1]]
    letter = ((data | 32) >= 97) & ((data | 32) <= 122)
    upper, digit, high = letter & (data < 97), (data >= 48) & (data <= 57), data >= 128
    stop = (data == 44) | (data == 46)
    symbol = (data > 32) & ~letter & ~digit & ~high & ~stop
    hashes = span_hashes(data, starts, ends)
    same = np.concatenate(([0, 0], np.cumsum(hashes[1:] == hashes[:-1])))[:len(words) and len(hashes) + 1]
    repeats = same[first[1:]] - same[np.minimum(first[:-1] + 1, first[1:])] if len(hashes) else np.zeros(len(words))
    distinct = np.diff(shingle_sets(data, offsets, 3)[1])
    named = np.concatenate(([0], np.cumsum(letter | digit | high)))
    bare = np.concatenate(([0], np.cumsum(named[ends] == named[starts])))
    return np.column_stack((
        share(upper, size), share(symbol, size), share(stop, size), share(digit, size), share(high, size),
        size / np.maximum(words, 1) / 10, repeats / np.maximum(words - 1, 1),
        distinct / np.maximum(words - 2, 1), (bare[first[1:]] - bare[first[:-1]]) / np.maximum(words, 1), np.log1p(words) / 10)) * (words > 0)[:, None]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b, data, offsets in text_chunks(batch.column(1)):
            rows = text_measures(data, offsets)
            lists = pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32), rows.reshape(-1))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), lists], ["id", "measures"])


class QualityModel:
    """A network with one hidden layer; ``score`` gives the probability of good text."""

    def __init__(self, centre: np.ndarray, spread: np.ndarray, hidden: int = 16, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.centre, self.spread = centre, spread
        self.weights = [rng.normal(0, 0.5, (len(centre), hidden)), np.zeros(hidden), rng.normal(0, 0.3, hidden), np.zeros(1)]

    def _forward(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = ((rows - self.centre) / self.spread).clip(-8, 8)
        inner = np.tanh(x @ self.weights[0] + self.weights[1])
        return x, inner, inner @ self.weights[2] + self.weights[3]

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self._forward(rows)[2].clip(-30, 30)))

    def _slopes(self, rows: np.ndarray, slope_of_output: np.ndarray) -> list[np.ndarray]:
        x, inner, _ = self._forward(rows)
        back = np.outer(slope_of_output, self.weights[2]) * (1 - inner ** 2)
        return [x.T @ back, back.sum(0), inner.T @ slope_of_output, slope_of_output.sum(keepdims=True)]


def fit_quality(positives: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400,
                rate: float = 0.02) -> QualityModel:
    """Minimise prior * loss(positives, 1) + max(0, loss(unlabelled, 0) - prior * loss(positives, 0))."""
    model = QualityModel(unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3)
    mean, square = [np.zeros_like(w) for w in model.weights], [np.zeros_like(w) for w in model.weights]
    for step in range(1, steps + 1):
        p, u = model.score(positives), model.score(unlabelled)
        bad_risk = -np.log1p(-u.clip(0, 1 - 1e-9)).mean() + prior * np.log1p(-p.clip(0, 1 - 1e-9)).mean()
        if bad_risk >= 0:
            slopes = [a + b for a, b in zip(model._slopes(positives, np.full(len(p), -prior / len(p))),
                                            model._slopes(unlabelled, u / len(u)), strict=True)]
        else:  # overfitted: step back up the negative part alone
            slopes = [a + b for a, b in zip(model._slopes(positives, prior * p / len(p)),
                                            model._slopes(unlabelled, -u / len(u)), strict=True)]
        for w, g, m, s in zip(model.weights, slopes, mean, square, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return model


def _score(model: QualityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(1).flatten().to_numpy().reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(rows))], ["id", "score"])
    return run


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "quality", sample: int = 30_000) -> DataFrame:
    """One row (id, ``score`` from 0 to 1, higher for better text) per document.

    ``learn_from`` restricts the rows used for fitting. Without any usable label, all score 0.5.
    """
    spark = docs.sparkSession
    path = f"{new_run_dir(spark, 'quality')}/measures"
    docs.select(F.col(id_col).cast("long").alias("id"), text_col).mapInArrow(
        _measure, "id long, measures array<double>").write.parquet(path)
    measures = spark.read.parquet(path)
    known = labels.filter(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).alias("_good"))
    train = measures.withColumnRenamed("id", id_col).filter(F.lit(True) if learn_from is None else learn_from)
    train = train.withColumnRenamed(id_col, "id").join(known, "id", "left")
    good, all_known = train.filter("_good is not null").agg(F.count_if(F.col("_good") == 1), F.count("*")).first()

    def rows(which: str) -> np.ndarray:
        found = train.filter(which).orderBy(F.xxhash64("id"), "id").limit(sample).select("measures").collect()
        return np.array([r.measures for r in found]).reshape(-1, len(MEASURES))

    # The unlabelled set stands for all texts, so it is drawn from every row, whatever its label.
    positives, unlabelled = rows("_good = 1"), rows("true")
    if not len(positives):
        return measures.select(F.col("id").alias(id_col), F.lit(0.5).alias("score"))
    model = fit_quality(positives, unlabelled, prior=min(0.95, (good + 1) / (all_known + 2)))
    return measures.mapInArrow(_score(model), "id long, score double").withColumnRenamed("id", id_col)


def held_out(id_col: str = "doc_id") -> Column:
    """A quarter of all ids, by their checksum; labels of these rows are kept for testing."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def run_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document and whether it passes 0.7."""
    scored = score_quality(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"), ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
