"""Language identification by Bayesian fusion of text, markup and address evidence.

The posterior of a language multiplies
- the likelihood of the text's byte triples under each language (naive Bayes over hashed triples,
  counted over all labelled documents; long texts are damped, as their triples are not independent),
- the likelihood of the language that the markup declares, given the true one, and
- a prior of the host, smoothed towards its domain, then its address suffix, then all texts.
Markup tables and priors are grouped sums of the text posteriors over the whole input.

Missing evidence (null text, address or declaration) leaves the rest to decide; with none at all
the overall prior does. Repeated rows count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import regex_capture
from quarry.llm.textbuf import LOWER, text_chunks
from quarry.session import new_run_dir
from quarry.sources.files import read_table

TRIPLES = 1 << 14
MOST_TRIPLES = 100
SMOOTHING = 20.0
HIDDEN_PARTS = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;"


def hashed_triples(data: np.ndarray) -> np.ndarray:
    """A number below ``TRIPLES`` for the three bytes from each position on (A-Z lower-cased)."""
    codes = LOWER[data].astype(np.uint32)
    joined = codes[:-2] | codes[1:-1] << np.uint32(8) | codes[2:] << np.uint32(16)
    return (joined * np.uint32(0x9E3779B1) >> np.uint32(18)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), dtype=object)
        for a, b, data, offsets in text_chunks(batch.column(1)):
            triples = hashed_triples(data) if len(data) > 2 else np.zeros(0, dtype=np.int64)
            for i in range(a, b):
                own = triples[offsets[i - a]:max(offsets[i - a], offsets[i - a + 1] - 2)]
                total = counts.setdefault(langs[i], np.zeros(TRIPLES, dtype=np.int64))
                if len(own) < 2000:
                    np.add.at(total, own, 1)
                else:
                    total += np.bincount(own, minlength=TRIPLES)
    for lang, total in counts.items():
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(total[at])],
                                         ["lang", "triple", "n"])


def fit_triples(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> tuple[list[str], np.ndarray]:
    """Languages and the log probability of every hashed triple in each of them."""
    counted = (docs.filter(F.col(lang_col).isNotNull()).select(lang_col, text_col)
               .mapInArrow(_count, "lang string, triple long, n long").groupBy("lang", "triple").agg(F.sum("n").alias("n")))
    rows = counted.toPandas()
    langs = sorted(rows["lang"].unique())
    table = np.full((len(langs), TRIPLES), 0.5)
    table[np.searchsorted(langs, rows["lang"].to_numpy(str)) if len(rows) else [], rows["triple"]] += rows["n"]
    return langs, np.log(table / table.sum(axis=1, keepdims=True))


def _likelihoods(table: np.ndarray, kept: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in text_chunks(batch.column(kept)):
                triples = hashed_triples(data) if len(data) > 2 else np.zeros(0, dtype=np.int64)
                first = np.minimum(offsets[:-1], len(triples))
                end = np.minimum(np.maximum(offsets[1:] - 2, offsets[:-1]), len(triples))
                columns = []
                for row in table:
                    sums = np.concatenate(([0.0], np.cumsum(row[triples])))
                    n = end - first
                    columns.append((sums[end] - sums[first]) / np.maximum(n, 1) * np.minimum(n, MOST_TRIPLES))
                rows = np.column_stack(columns)
                lists = pa.ListArray.from_arrays(np.arange(0, rows.size + 1, len(table), dtype=np.int32), rows.reshape(-1))
                yield pa.RecordBatch.from_arrays([*(c.slice(a, b - a) for c in batch.columns[:kept]), lists],
                                                 [*batch.schema.names[:kept], "text_log"])
    return run


def identify_languages(texts: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``language`` and ``confidence`` to rows with the columns text, host and declared.

    ``labelled`` (text, lang) teaches the text model. All columns but the text are kept.
    """
    spark = texts.sparkSession
    path = f"{new_run_dir(spark, 'languages')}/evidence"
    langs, table = fit_triples(labelled)
    kept = [c for c in texts.columns if c != "text"]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.select(*kept).schema)
    if not langs:
        return texts.select(*kept, F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("confidence"))
    texts.select(*kept, "text").mapInArrow(_likelihoods(table, len(kept)), f"{fields}, text_log array<double>").write.parquet(path)

    names = F.split(F.lower("host"), r"\.")
    last = F.when(F.size(names) > 1, F.element_at(names, -1))
    rows = (spark.read.parquet(path).withColumn("_suffix", last)
            .withColumn("_domain", F.when(F.size(names) > 1, F.concat_ws(".", F.element_at(names, -2), last)))
            .withColumn("_declared", F.lower(F.regexp_extract("declared", "^[A-Za-z]+", 0))))
    highest = F.array_max("text_log")
    weights = F.transform("text_log", lambda x: F.exp(x - highest))
    total = F.aggregate(weights, F.lit(0.0), lambda s, x: s + x)
    rows = rows.withColumn("_p", F.transform(weights, lambda x: x / total))
    sums = F.array(*[F.sum(F.element_at("_p", k + 1)) for k in range(len(langs))])

    overall = rows.agg(sums.alias("n")).first().n or [0.0] * len(langs)
    overall = np.array([x or 0.0 for x in overall]) + 1
    prior = F.array(*[F.lit(float(x)) for x in overall / overall.sum()])
    n_of = lambda column: F.aggregate(column, F.lit(0.0), lambda s, x: s + x)
    smoothed = lambda own, above: F.zip_with(own, above, lambda n, p: (n + SMOOTHING * p) / (n_of(own) + SMOOTHING))

    by_host = rows.filter("host is not null").groupBy("host", "_domain", "_suffix").agg(sums.alias("_host_n"))
    vector_sum = lambda column: F.array(*[F.sum(F.element_at(column, k + 1)) for k in range(len(langs))])
    by_domain = by_host.groupBy("_domain", "_suffix").agg(vector_sum("_host_n").alias("_domain_n"))
    by_suffix = by_domain.groupBy("_suffix").agg(vector_sum("_domain_n").alias("_suffix_n"))
    by_suffix = by_suffix.withColumn("_suffix_p", smoothed(F.col("_suffix_n"), prior)).drop("_suffix_n")
    by_domain = (by_domain.join(by_suffix, "_suffix").withColumn("_domain_p", smoothed(F.col("_domain_n"), F.col("_suffix_p")))
                 .select("_domain", "_domain_p"))
    by_host = (by_host.join(by_domain, "_domain", "left")
               .withColumn("_prior", smoothed(F.col("_host_n"), F.coalesce("_domain_p", prior))).select("host", "_prior"))

    declared = rows.filter("_declared <> ''").groupBy("_declared").agg(sums.alias("_declared_n"))
    # P(declared | language), smoothed by one text in a hundred declarations.
    given = F.zip_with("_declared_n", F.array(*[F.lit(float(x)) for x in overall]), lambda n, all_n: (n + 0.01 * all_n / 100 + 0.01) / (all_n + 1))
    declared = declared.withColumn("_given", given).drop("_declared_n")

    fused = rows.join(by_host, "host", "left").join(declared, "_declared", "left")
    logs = F.zip_with("text_log", F.coalesce("_prior", prior), lambda t, p: t + F.log(p))
    logs = F.when(F.col("_given").isNull(), logs).otherwise(F.zip_with(logs, "_given", lambda t, p: t + F.log(p)))
    fused = fused.withColumn("_logs", logs)
    top = F.array_max("_logs")
    return fused.select(*kept, F.element_at(F.array(*map(F.lit, langs)), F.array_position("_logs", top).cast("int")).alias("language"),
                        (1 / F.aggregate("_logs", F.lit(0.0), lambda s, x: s + F.exp(x - top))).alias("confidence"))


def run_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document and web page; ``doc_id`` or ``page_id`` tells which a row is.

    A document's source stands for its host.
    """
    docs = read_table(spark, source_dir, "documents")
    pages = read_table(spark, source_dir, "pages").select(
        F.lit(None).cast("long").alias("doc_id"), "page_id", regex_capture("url", r"^[a-z+]+://([^/:?#]+)").alias("host"),
        regex_capture("html", r"(?i)<html[^>]*\slang=[\"']?([A-Za-z-]+)").alias("declared"),
        F.regexp_replace("html", HIDDEN_PARTS, " ").alias("text"))
    texts = docs.select("doc_id", F.lit(None).cast("long").alias("page_id"), F.col("source").alias("host"),
                        F.lit(None).cast("string").alias("declared"), "text").unionByName(pages)
    return identify_languages(texts, docs.select("text", "lang")).drop("declared")
