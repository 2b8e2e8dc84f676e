"""Metrics of a scored table (label, predicted class, score), as DataFrame aggregates.

They work on any scored table, whatever produced the scores, and run distributed:
the ROC curve and its area group rows by distinct score and take running sums over
range buckets instead of a global sort in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordered import running_totals


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Share of rows whose prediction equals the label (NULL with no rows) and the row count."""
    hit = (F.col(prediction) == F.col(label)).cast("double")
    return scored.agg(F.avg(hit).alias("accuracy"), F.count(F.lit(1)).alias("n"))


def confusion_matrix(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Counts by actual and predicted class for classes 0 and 1, empty cells as 0."""
    spark = scored.sparkSession
    grid = spark.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)], "actual int, predicted int")
    counts = (scored.groupBy(F.col(label).cast("int").alias("actual"),
                             F.col(prediction).cast("int").alias("predicted"))
              .agg(F.count(F.lit(1)).alias("count")))
    return (F.broadcast(grid).join(counts, ["actual", "predicted"], "left")
            .select("actual", "predicted", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def classification_report(scored: DataFrame, label: str = "label",
                          prediction: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per class, then macro and support-weighted means.

    A ratio that divides by zero is 0.
    """
    cm = confusion_matrix(scored, label, prediction)
    c = {(a, p): F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col("count")))
         for a in (0, 1) for p in (0, 1)}
    row = cm.agg(*[v.alias(f"c{a}{p}") for (a, p), v in c.items()])
    z = lambda e: F.coalesce(e, F.lit(0.0))
    structs = []
    for k in (0, 1):
        o = 1 - k
        tp, fp, fn = F.col(f"c{k}{k}"), F.col(f"c{o}{k}"), F.col(f"c{k}{o}")
        precision = z(F.try_divide(tp.cast("double"), (tp + fp).cast("double")))
        recall = z(F.try_divide(tp.cast("double"), (tp + fn).cast("double")))
        f1 = z(F.try_divide(F.lit(2.0) * precision * recall, precision + recall))
        structs.append((str(k), precision, recall, f1, tp + fn))
    per = row.select(*[F.struct(F.lit(n).alias("label"), p.alias("precision"), r.alias("recall"),
                                f.alias("f1"), s.cast("bigint").alias("support")).alias(f"k{n}")
                       for n, p, r, f, s in structs])
    total = F.col("k0.support") + F.col("k1.support")
    macro = F.struct(F.lit("macro avg").alias("label"),
                     *[((F.col(f"k0.{m}") + F.col(f"k1.{m}")) / 2).alias(m) for m in ("precision", "recall", "f1")],
                     total.alias("support"))
    weighted = F.struct(F.lit("weighted avg").alias("label"),
                        *[z(F.try_divide(F.col(f"k0.{m}") * F.col("k0.support") + F.col(f"k1.{m}")
                                         * F.col("k1.support"), total.cast("double"))).alias(m)
                          for m in ("precision", "recall", "f1")],
                        total.alias("support"))
    return per.select(F.inline(F.array("k0", "k1", macro, weighted)))


def _score_groups(scored: DataFrame, label: str, score: str) -> DataFrame:
    return (scored.filter(F.col(score).isNotNull())
            .groupBy(F.col(score).cast("double").alias("score"))
            .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")))


def roc_curve(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """ROC points: a first row (NULL, 0, 0), then one row per distinct score, descending.

    fpr and tpr count rows scoring at or above the threshold; both are NULL when
    the table has no negatives or no positives. Collinear points are kept.
    """
    groups = running_totals(_score_groups(scored, label, score), "score", ["pos", "neg"],
                            descending=True)
    both = (F.col("neg_total") > 0) & (F.col("pos_total") > 0)
    share = lambda c: F.when(both, (F.col(f"{c}_before") + F.col(c)).cast("double") / F.col(f"{c}_total"))
    points = groups.select(F.col("score").alias("threshold"), share("neg").alias("fpr"), share("pos").alias("tpr"))
    origin = scored.sparkSession.createDataFrame([(None, 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return origin.unionByName(points).orderBy(F.col("threshold").desc_nulls_first())


def roc_auc(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Trapezoid area under the ROC curve; tied scores form one step. NULL without both classes."""
    groups = running_totals(_score_groups(scored, label, score), "score", ["pos"], descending=True)
    agg = groups.agg(F.sum(F.col("neg").cast("double") * (F.col("pos_before") + F.col("pos") / F.lit(2.0))).alias("_area"),
                     F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    return agg.select(F.try_divide(F.col("_area"), F.col("_p").cast("double") * F.col("_n").cast("double"))
                      .alias("auc"))
