"""Toxicity scores on held-out rows and on odd ones. The rude words are made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import toxicity


def _texts():
    """600 texts of harmless words; every eighth also holds a rude word or two."""
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(800)]
    rude = ["Zonkhead", "vrilpish", "ünfrob"]
    texts = []
    for k in range(600):
        text = list(rng.choice(words, rng.integers(5, 400)))
        for word in rng.choice(rude, 1 + k % 2) if k % 8 == 0 else []:
            text.insert(int(rng.integers(len(text))), word.upper() + "!" if k % 3 else word)
        texts.append(" ".join(text))
    return texts


def test_held_out_rows_are_told_apart(spark):
    texts = list(enumerate(_texts()))
    docs = spark.createDataFrame([*texts, (9000, None), (9001, ""), (9002, " \n"), (9003, "zonkhead"), (9003, "zonkhead"), (None, "x")],
                                 "doc_id long, text string").withColumn("toxic", F.lit("clash")).repartition(3)
    labels = spark.createDataFrame([(k, int(k % 8 == 0) if k % 5 else None) for k, _ in texts], "doc_id long, toxic int")
    rows = toxicity.score_toxicity(docs, labels, F.col("doc_id") % 4 < 2).collect()
    assert len(rows) == 606 and all(0 <= r.score <= 1 for r in rows)
    unseen = {r.doc_id: r.score >= 0.3 for r in rows if r.doc_id is not None and r.doc_id % 4 >= 2 and r.doc_id < 600}
    assert np.mean([flag == (k % 8 == 0) for k, flag in unseen.items()]) > 0.95
    scores = {r.doc_id: r.score for r in rows}
    assert scores[9000] == scores[9001] == scores[9002] < 0.3 <= scores[9003]


def test_word_sets_ignore_case_signs_and_repetition():
    texts = ["Ab, ab é AB", "", "é ab"]
    data = np.frombuffer("".join(texts).encode(), dtype=np.uint8)
    words, bounds = toxicity.word_sets(data, np.concatenate(([0], np.cumsum([len(t.encode()) for t in texts]))))
    assert np.diff(bounds).tolist() == [2, 0, 2]
    assert len(set(words[:2].tolist()) & set(words[2:].tolist())) == 1


def test_without_confirmed_texts_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (3, 1)], "doc_id long, toxic int")
    assert [r.score for r in toxicity.score_toxicity(docs, labels).collect()] == [0.0, 0.0]
    assert toxicity.score_toxicity(docs.limit(0), labels).count() == 0


def test_held_out_labels(spark, data_root):
    scored = toxicity.run_toxicity(spark, f"{data_root}/sf0.1")
    rows = scored.join(spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"), "doc_id").filter("held_out").collect()
    assert np.mean([r.predicted for r in rows if r.toxic == 1]) > 0.8 and np.mean([r.predicted for r in rows if r.toxic == 0]) < 0.03
