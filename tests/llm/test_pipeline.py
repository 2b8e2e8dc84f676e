"""The whole pipeline on odd rows: nulls in every column, empty and long texts, repeated rows and clashing names.

All texts are made up for the test.
"""

import numpy as np
import pytest

import corpus_pipeline
from quarry.llm import length_batches, near_duplicates, quality, repeated_passages, source_mix, toxicity

CLASHES = ["id", "text_a", "score", "size", "length", "bucket", "batch", "slot", "padded_length", "component_id", "kept", "rep", "block", "words", "first",
           "shard", "turn", "target", "measures", "language", "confidence", "text_log", "n_bytes", "label", "quality", "_id", "_source"]


def _rows():
    rng = np.random.default_rng(21)
    words = ["".join(rng.choice(list("abcdefghij"), rng.integers(2, 8))) for _ in range(3000)]
    prose = lambda n: " ".join(rng.choice(words, n)).capitalize() + "."
    shared = prose(60)
    good = {k: prose(int(rng.integers(40, 200))) for k in range(120)}
    good |= {200: good[3], 201: good[3], 202: good[5] + " more", 203: prose(100) + " " + shared, 204: prose(100) + " " + shared, 205: prose(20_000)}
    bad = {300 + k: "".join(rng.choice(list("#$%&*=|~ 0123"), 400)) for k in range(60)}
    rows = [(k, t, ["en", None][k % 2], ["b", "a", None][k % 3], len(t)) for k, t in (good | bad).items()]
    return [*rows, rows[0], rows[1], (400, None, None, None, None), (401, "", "en", "a", 0), (None, good[7], "en", "a", 5), (402, "one", "en", "only", 3)], good, bad


@pytest.fixture(scope="module")
def folder(spark, scratch):
    rows, good, bad = _rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3)
    path = f"{scratch}/odd-corpus"
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([*((k, 1, 0) for k in good if k % 3), *((k, 0, None) for k in bad), (400, None, None), (None, 1, 1)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_good_texts_once(spark, folder):
    _, good, bad = _rows()
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} <= set(good) | {400, 401, 402}
    assert len({r.doc_id for r in packed} & set(good)) > 0.8 * len(good) and not {200, 201, 202} & {r.doc_id for r in packed}
    docs, seen = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns
        seen[name], docs = after.collect(), after
    once = {r.doc_id: r.text for r in seen["repeated_passages"]}
    assert len(once) == len(seen["repeated_passages"]) and once[10] == good[10] and once[205] == good[205]


def test_clashing_columns_stay(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").filter("doc_id < 30")
    wide = docs.select("*", *[docs["n_chars"].alias(c) for c in CLASHES]).cache()
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, wide, folder)
        assert after.columns == wide.columns and after.count() > 0, name
    for result in (near_duplicates.near_duplicate_groups(wide), quality.score_quality(wide, labels), toxicity.score_toxicity(wide, labels),
                   repeated_passages.remove_repeated(wide), source_mix.mix_sources(wide, [1])[0]):
        assert result.count() >= 28
    assert length_batches.length_batches(wide.drop("length", "bucket", "batch", "slot", "padded_length")).count() >= 28


def test_empty_tables_pass_all_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0
