"""Toxicity by non-negative positive-unlabelled learning over the words of whole texts.

Confirmed toxic texts are the positives. Other texts count as unlabelled, since most were never
looked at and some are toxic too. A linear model over hashed words is fitted with NumPy to

    prior * loss(toxic, 1) + max(0, loss(unlabelled, 0) - prior * loss(toxic, 0)),

where the class prior is the toxic share among the labels of the training rows. The second part
estimates the risk on harmless texts; it cannot be negative, so once it is, the model has learnt
single texts by heart and steps back.

What counts is which words a text holds, not how often or how long it is: one insult in a long text
weighs as much as in a short one. Words are runs of letters; A to Z are lower-cased. Null and empty
texts hold none and get the score of a text without telling words. Repeated rows are scored alike.
Fitting uses at most ``sample`` toxic and as many unlabelled texts, chosen by a hash of their ids;
every document is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.quality import held_out
from quarry.llm.textbuf import LOWER, span_hashes, text_chunks, word_spans
from quarry.sources.files import read_table

BITS = 20
LETTERS = np.full(256, 0x20, dtype=np.uint8)  # lower-cased letters and all bytes of letters beyond ASCII; the rest divides words
LETTERS[97:123], LETTERS[65:91], LETTERS[128:] = np.arange(97, 123), LOWER[65:91], np.arange(128, 256)


def word_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed words of all documents end to end, and each document's offset among them."""
    data = LETTERS[data]
    starts, ends, first = word_spans(data, offsets)
    hashes = (span_hashes(data, starts, ends) >> np.uint64(64 - BITS)).astype(np.int64)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    found = np.unique((rows << BITS) | hashes)
    return found & ((1 << BITS) - 1), np.searchsorted(found >> BITS, np.arange(len(offsets)))


def _word_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b, data, offsets in text_chunks(batch.column(2)):
            words, bounds = word_sets(data, offsets)
            packed = [words[x:y].astype(np.int32).tobytes() for x, y in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*(c.slice(a, b - a) for c in batch.columns[:2]), pa.array(packed, pa.binary())],
                                             ["toxic", "other", "words"])


class WordModel:
    """Sum of the weights of a text's words, as a probability; words without a weight don't count."""

    def __init__(self, words: np.ndarray, weights: np.ndarray, level: float):
        self.words, self.weights, self.level = words, weights, level

    def score(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.words, words), max(0, len(self.words) - 1))
        known = self.words[at] == words if len(self.words) else np.zeros(len(words), dtype=bool)
        sums = np.concatenate(([0], np.cumsum(np.where(known, self.weights[at] if len(self.weights) else 0.0, 0.0))))
        return 1 / (1 + np.exp(-(sums[bounds[1:]] - sums[bounds[:-1]] + self.level).clip(-30, 30)))


def telling_words(positives: list[np.ndarray], unlabelled: list[np.ndarray], least: int = 3, sure: float = 12.0) -> np.ndarray:
    """Words that more toxic texts hold than chance explains, by a likelihood ratio test of both shares."""
    with_p, with_u = (np.bincount(np.concatenate(x), minlength=1 << BITS).astype(float) for x in (positives, unlabelled))
    n_p, n_u = len(positives), len(unlabelled)
    share = (with_p + with_u) / (n_p + n_u)

    def surprise(held: np.ndarray, n: int) -> np.ndarray:
        part = lambda seen, meant: seen * np.log(np.maximum(seen, 1e-12) / np.maximum(meant, 1e-12))
        return 2 * (part(held, n * share) + part(n - held, n * (1 - share)))

    more = (with_p >= least) & (with_p / n_p > with_u / n_u)
    return np.flatnonzero(more & (surprise(with_p, n_p) + surprise(with_u, n_u) > sure))


def fit_words(positives: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 400, rate: float = 0.05,
              decay: float = 1e-4) -> WordModel:
    """Minimise the non-negative risk over the telling words; ``decay`` keeps weights of rare words small."""
    words = telling_words(positives, unlabelled)
    place = np.full(1 << BITS, -1)
    place[words] = np.arange(len(words))

    def rows(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        column = place[np.concatenate(texts)]
        return text[column >= 0], column[column >= 0]

    sets = [(*rows(texts), len(texts)) for texts in (positives, unlabelled)]
    weights = np.append(np.zeros(len(words)), np.log(prior / (1 - prior)))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        toxic, other = (1 / (1 + np.exp(-(np.bincount(t, weights[c], n) + weights[-1]).clip(-30, 30))) for t, c, n in sets)
        harmless = -np.log1p(-other.clip(0, 1 - 1e-9)).mean() + prior * np.log1p(-toxic.clip(0, 1 - 1e-9)).mean()
        # Slopes of the loss by each text's sum; below zero, only the harmless part counts, upwards.
        by_text = (np.full(len(toxic), -prior / len(toxic)), other / len(other)) if harmless >= 0 else (
            prior * toxic / len(toxic), -other / len(other))
        slope = sum(np.append(np.bincount(c, s[t], len(words)), s.sum()) for (t, c, _), s in zip(sets, by_text, strict=True))
        slope[:-1] += decay * weights[:-1]
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope ** 2 - square)
        weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return WordModel(words, weights[:-1], weights[-1])


def _score(model: WordModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in text_chunks(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(model.score(*word_sets(data, offsets)))],
                                                 ["id", "score"])
    return run


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic", sample: int = 20_000) -> DataFrame:
    """One row (id, ``score`` from 0 to 1, higher for toxic text) per document.

    ``learn_from`` is a condition on the id that restricts the rows used for fitting. Labels other
    than 1 only serve the class prior. Without a confirmed toxic text all rows score 0.
    """
    usable = F.col(id_col).isNotNull() & (F.lit(True) if learn_from is None else learn_from)
    known = labels.filter(usable & F.col(label_col).isNotNull()).groupBy(id_col).agg(F.max(F.col(label_col) == 1).alias("_toxic"))
    toxic, all_known = known.agg(F.count_if("_toxic"), F.count("*")).first()
    order = (F.xxhash64(id_col), id_col)
    ids = docs.filter(usable).select(id_col).distinct()
    confirmed = ids.join(known.filter("_toxic"), id_col, "left_semi").orderBy(*order).limit(sample).withColumn("_in", F.lit(1))
    others = ids.orderBy(*order).limit(sample).withColumn("_in", F.lit(2))
    chosen = confirmed.unionByName(others).groupBy(id_col).agg(F.sum("_in").alias("_in"))  # at most 2 * sample ids
    fitted = (docs.select(id_col, F.col(text_col).alias("_text")).join(F.broadcast(chosen), id_col)
              .select(F.col("_in") % 2 == 1, F.col("_in") >= 2, "_text").mapInArrow(_word_sets, "toxic boolean, other boolean, words binary").collect())
    sets = [(r.toxic, r.other, np.frombuffer(r.words, dtype=np.int32)) for r in fitted]
    positives, unlabelled = [w for p, _, w in sets if p], [w for _, u, w in sets if u]
    if not positives:
        return docs.select(F.col(id_col).cast("long").alias(id_col), F.lit(0.0).alias("score"))
    model = fit_words(positives, unlabelled, prior=min(0.95, (toxic + 1) / (all_known + 2)))
    scored = docs.select(F.col(id_col).cast("long").alias("id"), text_col).mapInArrow(_score(model), "id long, score double")
    return scored.withColumnRenamed("id", id_col)


def run_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document and whether it reaches 0.3."""
    scored = score_toxicity(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"), ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
