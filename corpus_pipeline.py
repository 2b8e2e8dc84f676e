"""From raw documents to padded training batches.

``STAGES`` run in order, each over all documents that the one before kept. Every result is stored
in the session's shared checkpoint folder and read again, so a lost executor repeats no earlier
stage. All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.length_batches import length_batches
from quarry.llm.near_duplicates import drop_near_duplicates
from quarry.llm.quality import held_out, score_quality
from quarry.llm.repeated_passages import drop_repeated_passages
from quarry.llm.source_mix import mixed_documents
from quarry.session import new_run_dir
from quarry.sources.files import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that are more likely good than bad text."""
    scores = score_quality(docs, read_table(spark, source_dir, "labels"), ~held_out())
    return docs.join(scores.filter("score >= 0.5"), "doc_id", "left_semi").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of every group that shares 80% of its five-word shingles."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Texts without strings of 200 bytes that occur more than once."""
    return drop_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Sources at their target weights; a document used twice comes twice."""
    return mixed_documents(docs, weights=[3, 1, 2]).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Every text with its place in a padded batch."""
    return length_batches(docs, keep=("text", "lang", "source"))


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix),
    ("length_batches", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir``."""
    docs, path = read_table(spark, source_dir, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
