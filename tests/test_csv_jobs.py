"""Jobs over folders of CSV files, and classifiers as named jobs. Small inputs are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.__main__ import main
from quarry.operators import classify
from quarry.plans import forum, survival
from quarry.sources.files import SPACED_TIMESTAMP, column_types, load_csv, read_table, write_csv


@pytest.fixture(scope="module")
def csv_dir(spark, sf001, scratch):
    for name in ("forum_users", "forum_posts", "forum_votes", "post_links", "forum_comments"):
        write_csv(spark.read.parquet(f"{sf001}/{name}.parquet").repartition(2), f"{scratch}/forum-csv/{name}.csv", "gzip", SPACED_TIMESTAMP)
    return f"{scratch}/forum-csv"


def test_types_come_from_all_values(spark):
    columns = {"whole": ["0", "-7", "9223372036854775807"], "part": ["0", "1.50", "-0.25"], "time": ["2024-05-01 09:30:00.000000", None, None],
               "plus": ["1", "+1", "2"], "zeros": ["1", "007", "2"], "large": ["1", "9223372036854775808", "2"], "none": [None] * 3,
               "empty": ["1", "", "2"], "word": ["NULL", "1", "2"], "line": ["1\n", "1", "2"], "no such day": ["2024-02-30 09:30:00.000000", None, None],
               "minus": ["-0", "1", "2"], "end.": ["1.", "2", "3"]}
    raw = spark.createDataFrame([tuple(r) for r in zip(*columns.values(), strict=True)], ", ".join(f"`{c}` string" for c in columns))
    assert column_types(raw) == dict.fromkeys(columns, "string") | {"whole": "bigint", "part": "double", "time": "timestamp_ntz"}


def test_loading_changes_no_value(spark, sf001, csv_dir):
    for name in ("forum_comments", "forum_votes"):
        table, loaded = spark.read.parquet(f"{sf001}/{name}.parquet"), load_csv(spark, f"{csv_dir}/{name}.csv")
        kept = table.select(*[F.col(c).cast(t) for c, t in loaded.dtypes])
        assert loaded.columns == table.columns and loaded.exceptAll(kept).count() == kept.exceptAll(loaded).count() == 0


def test_forum_report_of_csv_files(spark, sf001, csv_dir):
    rows = {(r.table, r.column): r for r in forum.forum_csv_report(spark, csv_dir).collect()}
    comments = spark.read.parquet(f"{sf001}/forum_comments.parquet")
    assert rows["forum_comments", "UserId"].nulls == comments.filter("UserId IS NULL").count()
    assert {rows["forum_comments", c].type for c in ("Text", "UserDisplayName")} == {"string"}
    assert rows["forum_votes", "CreationDate"].type == "timestamp_ntz" and rows["forum_votes", "Id"].rows == spark.table("forum_votes").count()
    stored = {name: sorted(map(str, spark.table(name).collect())) for name in ("monthly_signups", "spam_posts", "duplicate_targets")}
    forum.forum_report(spark, sf001)
    assert stored == {name: sorted(map(str, spark.table(name).collect())) for name in stored} and all(stored.values())


def test_command_line_reads_csv_and_fits_a_forest(spark, sf001, csv_dir, scratch, monkeypatch):
    monkeypatch.setattr("quarry.__main__.build_session", lambda name: spark)
    main(["monthly_signups", csv_dir, f"{scratch}/signups"])
    assert spark.read.parquet(f"{scratch}/signups").count() == forum.run_monthly_signups(spark, sf001).count() > 0
    main(["fit_classifier", csv_dir, f"{scratch}/forest", "--set", "table=forum_posts", "--set", "key=Id", "--set", "label=PostTypeId",
          "--set", "features=['Score', 'CommentCount']", "--set", "trees=3", "--set", "max_depth=2"])
    assert {"test_auc", "importance_Score"} <= {r.term for r in spark.read.parquet(f"{scratch}/forest").collect()}
    with pytest.raises(Exception, match="no_such_table.parquet"):
        read_table(spark, csv_dir, "no_such_table")


def test_stored_classifiers_score_as_before(spark, scratch):
    rng = np.random.default_rng(3)
    rows = [(k, int(x + 0.3 * rng.normal() > 0.5), float(x), float(rng.random())) for k, x in enumerate(rng.random(400))]
    features = classify.prepare_features(spark.createDataFrame(rows, "id long, label int, x double, y double"), "id", "label", ["x", "y"])
    scored = features.select("label", F.col("x").alias("score"), (F.col("x") >= 0.5).cast("int").alias("prediction"))
    for _ in range(2):
        report = {r.analysis: r.rows for r in survival.classifier_report(
            features, "id", "x", ["x", "y"], scored, f"{scratch}/models", boosted_rounds=3).collect()}
    assert len(report) == 13 and report["classifier_features"] == 400 and report["single_feature_models"] == 4
    test = survival.split_scaled(features, "id", "x").filter("split = 'test'")
    again = survival.score_stored(f"{scratch}/models", "logistic", test, ["x"]).select("id", "probability")
    before = {r.id: r.probability for r in spark.table("score_rows").collect()}
    assert {r.id: r.probability for r in again.collect()} == pytest.approx(before)
    forest = survival.scored_models(features, "id", "x", boosted_rounds=3)["forest"]
    again = survival.score_stored(f"{scratch}/models", "forest", test, ["x"])
    assert {r.id: r.probability for r in again.collect()} == pytest.approx({r.id: r.probability for r in forest.collect()})
