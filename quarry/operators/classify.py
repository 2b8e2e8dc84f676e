"""Binary classification on Spark MLlib: feature preparation, a seeded hash split,
standard scaling, model fitting, scoring and model inspection.

Training is distributed (``pyspark.ml``); only fitted parameters -- a handful of
numbers or a tree's nodes -- ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Model
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import new_run_dir

# Deepest tree MLlib accepts; stands in for "no depth limit".
MAX_TREE_DEPTH = 30


def prepare_features(df: DataFrame, key: str, label: str, numeric: Sequence[str],
                     codes: Mapping[str, tuple[str, Mapping[object, float], float]] | None = None,
                     required: Sequence[str] = ()) -> DataFrame:
    """Drop incomplete rows, encode categories and assemble the feature array.

    ``codes`` maps an output feature name to ``(source column, {value: code}, default)``;
    a NULL source makes the row incomplete. Returns ``key``, ``label``, the features in
    order and ``features`` (array<double>).
    """
    codes = dict(codes or {})
    needed = [label, *numeric, *[src for src, _, _ in codes.values()], *required]
    out = df
    for c in needed:
        out = out.filter(F.col(c).isNotNull())
        if dict(df.dtypes).get(c) in ("double", "float"):
            out = out.filter(~F.isnan(F.col(c)))
    encoded = {}
    for name, (src, mapping, default) in codes.items():
        pairs = []
        for k, v in mapping.items():
            pairs += [F.lit(k), F.lit(float(v))]
        encoded[name] = F.coalesce(F.try_element_at(F.create_map(*pairs), F.col(src)), F.lit(float(default)))
    names = [*numeric, *codes]
    cols = [F.col(c).cast("double").alias(c) for c in numeric] + [e.alias(n) for n, e in encoded.items()]
    out = out.select(key, F.col(label).cast("int").alias("label"), *cols)
    return out.withColumn("features", F.array(*[F.col(n) for n in names]))


def hash_bucket(key: str, seed: int = 42) -> F.Column:
    """A repeatable number in [0, 10000) from the md5 of ``"<seed>:<key>"``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(10000)).cast("int")


def train_test_split(df: DataFrame, key: str, test_size: float = 0.3, seed: int = 42) -> DataFrame:
    """Add ``split`` ("train" or "test") from a seeded hash of ``key``.

    Each row's side depends only on its key and the seed, so the split is the same
    however the data is partitioned or re-read; sizes are only about the ratio.
    """
    cut = int(round(test_size * 10000))
    return df.withColumn("split", F.when(hash_bucket(key, seed) < cut, "test").otherwise("train"))


def standard_scale(df: DataFrame, col: str, out: str = "scaled", split: str = "split") -> DataFrame:
    """Z-score with the train rows' mean and population deviation (0 replaced by 1)."""
    train = df.filter(F.col(split) == "train")
    stats = train.agg(F.avg(col).alias("_m"), F.stddev_pop(col).alias("_s"))
    stats = stats.select("_m", F.when(F.col("_s") == 0, F.lit(1.0)).otherwise(F.col("_s")).alias("_s"))
    return (df.crossJoin(F.broadcast(stats))
            .withColumn(out, (F.col(col) - F.col("_m")) / F.col("_s")).drop("_m", "_s"))


def as_vector(df: DataFrame, cols: Sequence[str], out: str = "vec") -> DataFrame:
    return VectorAssembler(inputCols=list(cols), outputCol=out).transform(df)


def fit_logistic(train: DataFrame, cols: Sequence[str], c: float = 1.0) -> tuple[float, list[float]]:
    """L2-penalised logistic regression minimising ``0.5 |w|^2 + C * sum(log-loss)``.

    MLlib minimises ``mean(log-loss) + regParam / 2 * |w|^2``; dividing by C * n gives
    regParam = 1 / (C * n). The intercept is not penalised. Returns (intercept, weights).
    """
    n = train.count()
    lr = LogisticRegression(featuresCol="vec", labelCol="label", regParam=1.0 / (c * n),
                            elasticNetParam=0.0, standardization=False, fitIntercept=True,
                            maxIter=300, tol=1e-10)
    model = lr.fit(as_vector(train, cols))
    return float(model.intercept), [float(x) for x in model.coefficients]


def logistic_scores(df: DataFrame, intercept: float, weights: Mapping[str, float]) -> DataFrame:
    """Probability of class 1 and predicted class from fitted logistic parameters."""
    margin = F.lit(intercept)
    for c, w in weights.items():
        margin = margin + F.col(c) * F.lit(w)
    return df.withColumns({"probability": F.lit(1.0) / (F.lit(1.0) + F.exp(-margin)),
                           "prediction": F.when(margin > 0, 1).otherwise(0)})


def fit_tree(train: DataFrame, cols: Sequence[str], max_depth: int = 3, max_bins: int = 256,
             seed: int = 42) -> Model:
    """Decision tree with Gini impurity."""
    return DecisionTreeClassifier(featuresCol="vec", labelCol="label", maxDepth=max_depth,
                                  maxBins=max_bins, impurity="gini", seed=seed).fit(as_vector(train, cols))


def fit_forest(train: DataFrame, cols: Sequence[str], trees: int = 100, max_depth: int | None = None,
               max_bins: int = 256, seed: int = 42, fit_rows: int = 1_000_000) -> Model:
    """Random forest; ``max_depth=None`` means as deep as MLlib allows.

    Trees grow with the rows they are fitted on and are put together in the session's driver
    process, so they are fitted on a random sample of about ``fit_rows`` rows where there are more.
    """
    train = train.sample(min(1.0, fit_rows / max(1, train.count())), seed)
    depth = MAX_TREE_DEPTH if max_depth is None else max_depth
    return RandomForestClassifier(featuresCol="vec", labelCol="label", numTrees=trees, maxDepth=depth,
                                  maxBins=max_bins, impurity="gini", seed=seed).fit(as_vector(train, cols))


def fit_boosted(train: DataFrame, cols: Sequence[str], rounds: int = 100, max_depth: int = 6,
                rate: float = 0.3, max_bins: int = 256, seed: int = 42) -> Model:
    """Gradient-boosted trees (logistic loss): ``rounds`` rounds, depth and learning rate as given.

    Rounds run one after another, each a distributed job; the training table is
    cached for the duration of the fit.
    """
    data = as_vector(train, cols).cache()
    try:
        return GBTClassifier(featuresCol="vec", labelCol="label", maxIter=rounds, maxDepth=max_depth,
                             stepSize=rate, maxBins=max_bins, seed=seed).fit(data)
    finally:
        data.unpersist()


def score_rows(model: Model, df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Predicted class and probability of class 1 for every row of ``df``."""
    out = model.transform(as_vector(df, cols))
    return out.withColumn("probability", vector_to_array("probability")[1]).withColumn(
        "prediction", F.col("prediction").cast("int")).drop("vec", "rawPrediction")


def feature_importance(model: Model, names: Sequence[str]) -> DataFrame:
    """Impurity importances of a tree model as (feature, importance), largest first."""
    spark = SparkSession.getActiveSession()
    imp = model.featureImportances.toArray()
    rows = [(n, float(v)) for n, v in zip(names, imp)]
    return spark.createDataFrame(rows, "feature string, importance double").orderBy(
        F.col("importance").desc(), "feature")


def tree_rules(model: Model, names: Sequence[str]) -> DataFrame:
    """The nodes of a fitted decision tree: split feature and threshold, impurity, class counts.

    The model is saved under the checkpoint root and its node data read back as a
    table, so no tree walk happens on the driver.
    """
    spark = SparkSession.getActiveSession()
    path = new_run_dir(spark, "tree-model")
    model.write().save(path)
    nodes = spark.read.parquet(f"{path}/data")
    feature = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("split.featureIndex") + 1)
    leaf = F.col("leftChild") < 0
    return nodes.select(
        F.col("id").alias("node_id"),
        F.when(~leaf, feature).alias("feature"),
        F.when(~leaf, F.col("split.leftCategoriesOrThreshold")[0]).alias("threshold"),
        F.col("impurity"),
        F.col("impurityStats")[0].cast("bigint").alias("count_0"),
        F.col("impurityStats")[1].cast("bigint").alias("count_1"),
        F.col("prediction").cast("int").alias("prediction"),
        leaf.alias("is_leaf"),
        F.when(~leaf, F.col("leftChild")).alias("left_child"),
        F.when(~leaf, F.col("rightChild")).alias("right_child")).orderBy("node_id")
