"""Binary classifiers trained and compared on one labelled feature table.

The input is a table from ``prepare_features``: a key, ``label`` (0/1) and numeric
feature columns. Splits are hash-based and repeatable; metrics are computed on the
test rows with ``quarry.operators.metrics``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.ml import Model
from pyspark.ml.classification import (DecisionTreeClassificationModel, GBTClassificationModel,
                                       RandomForestClassificationModel)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import classify, metrics
from quarry.operators.reshape import union_labelled
from quarry.operators.stats import violin_stats
from quarry.session import checkpoint_root
from quarry.sources.catalog import save_table, stored_row_counts
from quarry.sources.files import read_table

MODEL_KINDS = {"tree": DecisionTreeClassificationModel, "forest": RandomForestClassificationModel,
               "boosted": GBTClassificationModel, "multi_feature_forest": RandomForestClassificationModel}


def stored(df: DataFrame) -> DataFrame:
    """The rows as a checkpoint in the session's shared folder, read again by every model."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def split_scaled(features: DataFrame, key: str, feature: str, test_size: float = 0.3,
                 seed: int = 42) -> DataFrame:
    """Rows with their ``split`` and the feature standardised on the train rows (``scaled``)."""
    return classify.standard_scale(classify.train_test_split(features, key, test_size, seed), feature)


def logistic_terms(scaled: DataFrame, c: float = 1.0) -> DataFrame:
    """Fitted intercept and weight of the scaled feature as (term, value)."""
    train = scaled.filter(F.col("split") == "train")
    b, (w,) = classify.fit_logistic(train, ["scaled"], c)
    return scaled.sparkSession.createDataFrame([("intercept", b), ("scaled", w)], "term string, value double")


def logistic_test_scores(scaled: DataFrame, key: str, c: float = 1.0) -> DataFrame:
    """Test rows scored by the logistic model fitted on the train rows."""
    train = scaled.filter(F.col("split") == "train")
    b, (w,) = classify.fit_logistic(train, ["scaled"], c)
    test = scaled.filter(F.col("split") == "test")
    return classify.logistic_scores(test, b, {"scaled": w}).select(key, "label", "probability", "prediction")


def _fitters(boosted_rounds: int):
    return {
        "tree": lambda tr, cols: classify.fit_tree(tr, cols, max_depth=3),
        "forest": lambda tr, cols: classify.fit_forest(tr, cols, trees=100, max_depth=None),
        "boosted": lambda tr, cols: classify.fit_boosted(tr, cols, rounds=boosted_rounds, max_depth=6, rate=0.3),
    }


def scored_models(features: DataFrame, key: str, feature: str, test_size: float = 0.3,
                  seed: int = 42, boosted_rounds: int = 100) -> dict[str, DataFrame]:
    """Test rows scored by four models on one feature: logistic (on the scaled feature),
    a depth-3 tree, a 100-tree forest and boosted trees."""
    scaled = stored(split_scaled(features, key, feature, test_size, seed))
    train = scaled.filter(F.col("split") == "train")
    test = scaled.filter(F.col("split") == "test")
    out = {"logistic": logistic_test_scores(scaled, key)}
    for name, fit in _fitters(boosted_rounds).items():
        model = fit(train, [feature])
        out[name] = classify.score_rows(model, test, [feature]).select(key, "label", "probability",
                                                                        "prediction")
    return out


def single_feature_models(features: DataFrame, key: str, feature: str, test_size: float = 0.3,
                          seed: int = 42, boosted_rounds: int = 100) -> DataFrame:
    """Accuracy and AUC on the test rows of each of the four models (model, accuracy, auc)."""
    return model_metrics(scored_models(features, key, feature, test_size, seed, boosted_rounds))


def model_metrics(scored_by_model: Mapping[str, DataFrame]) -> DataFrame:
    """Accuracy and AUC of each model's scored rows."""
    parts = []
    for name, scored in scored_by_model.items():
        acc = metrics.accuracy(scored)
        auc = metrics.roc_auc(scored, score="probability")
        parts.append(acc.crossJoin(auc).select(F.lit(name).alias("model"), "accuracy", "auc"))
    return reduce(DataFrame.unionByName, parts)


def compare_models(features: DataFrame, key: str, feature: str, test_size: float = 0.3,
                   seed: int = 42, boosted_rounds: int = 100) -> DataFrame:
    """ROC points and AUC of the four models on one shared test split, keyed by model."""
    return model_curves(scored_models(features, key, feature, test_size, seed, boosted_rounds))


def model_curves(scored_by_model: Mapping[str, DataFrame]) -> DataFrame:
    """ROC points and AUC of each model's scored rows."""
    parts = {}
    for name, scored in scored_by_model.items():
        curve = metrics.roc_curve(scored, score="probability")
        parts[name] = curve.crossJoin(metrics.roc_auc(scored, score="probability"))
    return union_labelled(parts, "model").select("model", "threshold", "fpr", "tpr", "auc")


def fitted_model_summary(features: DataFrame, key: str, feature_cols: Sequence[str], kind: str,
                         test_size: float = 0.3, seed: int = 42, **params) -> DataFrame:
    """Fit one tree model on the train rows; report its size and test metrics as (term, value)."""
    split = stored(classify.train_test_split(features, key, test_size, seed))
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    fit = {"tree": classify.fit_tree, "forest": classify.fit_forest, "boosted": classify.fit_boosted}[kind]
    model = fit(train, list(feature_cols), **params)
    scored = classify.score_rows(model, test, list(feature_cols))
    size = float(model.numNodes) if hasattr(model, "numNodes") else float(model.totalNumNodes)
    spark = features.sparkSession
    head = spark.createDataFrame([("nodes", size)], "term string, value double")
    acc = metrics.accuracy(scored).select(F.lit("test_accuracy").alias("term"), F.col("accuracy").alias("value"))
    auc = metrics.roc_auc(scored, score="probability").select(F.lit("test_auc").alias("term"),
                                                              F.col("auc").alias("value"))
    imp = classify.feature_importance(model, list(feature_cols)).select(
        F.concat(F.lit("importance_"), F.col("feature")).alias("term"), F.col("importance").alias("value"))
    return head.unionByName(acc).unionByName(auc).unionByName(imp)


def tree_rules(features: DataFrame, key: str, feature_cols: Sequence[str], test_size: float = 0.3,
               seed: int = 42, max_depth: int = 3) -> DataFrame:
    """Nodes of the depth-3 tree fitted on the train rows."""
    split = classify.train_test_split(features, key, test_size, seed)
    model = classify.fit_tree(split.filter(F.col("split") == "train"), list(feature_cols), max_depth=max_depth)
    return classify.tree_rules(model, list(feature_cols))


def multi_feature_forest(features: DataFrame, key: str, feature_cols: Sequence[str],
                         test_size: float = 0.2, seed: int = 42, trees: int = 100,
                         max_depth: int = 5) -> DataFrame:
    """A forest on several features: accuracy, AUC, per-class metrics and importances as (metric, value)."""
    split = stored(classify.train_test_split(features, key, test_size, seed))
    model = classify.fit_forest(split.filter(F.col("split") == "train"), list(feature_cols),
                                trees=trees, max_depth=max_depth)
    scored = classify.score_rows(model, split.filter(F.col("split") == "test"), list(feature_cols))
    return forest_metrics(model, scored, feature_cols)


def forest_metrics(model: Model, scored: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Accuracy, AUC, per-class metrics and importances of a forest as (metric, value)."""
    acc = metrics.accuracy(scored).select(F.lit("accuracy").alias("metric"), F.col("accuracy").alias("value"))
    auc = metrics.roc_auc(scored, score="probability").select(F.lit("auc").alias("metric"),
                                                              F.col("auc").alias("value"))
    report = metrics.classification_report(scored).filter(F.col("label").isin("0", "1"))
    per_class = report.select(F.inline(F.array(*[
        F.struct(F.concat(F.lit(f"{m}_"), F.col("label")).alias("metric"), F.col(m).cast("double").alias("value"))
        for m in ("precision", "recall", "f1")])))
    imp = classify.feature_importance(model, list(feature_cols)).select(
        F.concat(F.lit("importance_"), F.col("feature")).alias("metric"), F.col("importance").alias("value"))
    return acc.unionByName(auc).unionByName(per_class).unionByName(imp)


def score_stored(path: str, kind: str, rows: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Score rows with a model that ``classifier_report`` stored under ``path``.

    The logistic model is stored as its terms and scores the ``scaled`` feature.
    """
    if kind == "logistic":
        terms = {r.term: r.value for r in rows.sparkSession.read.parquet(f"{path}/logistic").collect()}
        return classify.logistic_scores(rows, terms.pop("intercept"), terms)
    return classify.score_rows(MODEL_KINDS[kind].load(f"{path}/{kind}"), rows, list(feature_cols))


def classifier_report(features: DataFrame, key: str, feature: str, feature_cols: Sequence[str], scored: DataFrame,
                      path: str, seed: int = 42, boosted_rounds: int = 100) -> DataFrame:
    """Train all classifiers, store them under ``path`` and every result as a table named after its analysis.

    The four models on one feature share a 70/30 split, the forest on all of ``feature_cols`` has an 80/20
    split. Each is fitted once, stored and loaded again, and all results come from the loaded models.
    ``scored`` (label, prediction, score) is the table that the single metrics describe. Tables and models
    of an earlier run are replaced. Returns one row per analysis with its rows.
    """
    spark = features.sparkSession
    features = stored(features)
    scaled, split = stored(split_scaled(features, key, feature, 0.3, seed)), stored(classify.train_test_split(features, key, 0.2, seed))
    part = lambda rows, name: rows.filter(F.col("split") == name)
    logistic_terms(scaled).write.mode("overwrite").parquet(f"{path}/logistic")
    for name, fit in _fitters(boosted_rounds).items():
        fit(part(scaled, "train"), [feature]).write().overwrite().save(f"{path}/{name}")
    (classify.fit_forest(part(split, "train"), list(feature_cols), trees=100, max_depth=5)
     .write().overwrite().save(f"{path}/multi_feature_forest"))
    by_model = {name: score_stored(path, name, part(scaled, "test"), [feature]).select(key, "label", "probability", "prediction")
                for name in ("logistic", *_fitters(boosted_rounds))}
    forest = RandomForestClassificationModel.load(f"{path}/multi_feature_forest")
    results = {
        "classifier_features": features,
        "train_test_split": scaled.select(key, "label", "split"),
        "standard_scale": scaled.select(key, "split", feature, "scaled"),
        "score_rows": by_model["logistic"],
        "accuracy": metrics.accuracy(scored),
        "confusion_matrix": metrics.confusion_matrix(scored),
        "classification_report": metrics.classification_report(scored),
        "roc_curve": metrics.roc_curve(scored),
        "roc_auc": metrics.roc_auc(scored),
        "feature_violin_by_label": violin_stats(features, feature, ["label"]),
        "single_feature_models": model_metrics(by_model),
        "multi_feature_forest": forest_metrics(forest, classify.score_rows(forest, part(split, "test"), list(feature_cols)), feature_cols),
        "compare_models": model_curves(by_model),
    }
    return stored_row_counts(spark, {name: save_table(df, name) for name, df in results.items()})


def run_fit_classifier(spark: SparkSession, source_dir: str, table: str, key: str, label: str, features: Sequence[str],
                       kind: str = "forest", **params) -> DataFrame:
    """Fit a ``tree``, ``forest`` or ``boosted`` classifier on numeric columns of a table of the folder.

    Rows with a missing value are left out. Returns the model's size, test metrics and importances.
    """
    rows = classify.prepare_features(read_table(spark, source_dir, table), key, label, list(features))
    return fitted_model_summary(rows, key, list(features), kind, **params)
