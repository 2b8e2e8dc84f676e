"""Report jobs store what their analyses return, also when they run again; models fit made-up rows."""

import pytest
from pyspark.sql import functions as F

from quarry.operators import ordered
from quarry.plans import forum, housing, indicators, players, shop, survival
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("module, job", [(forum, "forum_report"), (housing, "house_report"), (indicators, "country_report"),
                                         (players, "player_dashboard_refresh")])
def test_reports_store_every_analysis(spark, sf001, job, module):
    first = sorted(map(tuple, getattr(module, job)(spark, sf001).collect()))
    assert first == sorted(map(tuple, getattr(module, job)(spark, sf001).collect()))
    for name, rows in first:
        assert assert_same_rows(spark.table(name), getattr(module, f"{name.upper()}_SQL"), sf001) == rows


def test_bundle_replaces_every_result(spark, sf001, tmp_path):
    output = str(tmp_path / "bundle")
    first = sorted(map(tuple, shop.bike_results_bundle(spark, sf001, output).collect()))
    assert first == sorted(map(tuple, shop.bike_results_bundle(spark, sf001, output).collect())) and len(first) == 9
    for name, rows in first:
        stored = spark.read.parquet(f"{output}/{name}")
        sql = getattr(shop, f"{name.upper()}_SQL", None)
        assert (assert_same_rows(stored, sql, sf001) if sql else stored.count()) == rows


def test_ingest_sets_rows_aside_that_do_not_fit(spark, sf001, tmp_path):
    for name, schema in forum.FORUM_SCHEMAS.items():
        rows = spark.read.parquet(f"{sf001}/{name}.parquet").limit(20)
        rows = rows.select([F.col(c).cast("string") for c in rows.columns])
        key, number = schema.fields[0].name, next(f.name for f in schema.fields[1:] if f.dataType.typeName() in ("integer", "long"))
        odd = rows.limit(1).withColumn(key, F.lit(None).cast("string")).unionByName(rows.limit(1).withColumn(number, F.lit("many")))
        rows.unionByName(odd).write.parquet(str(tmp_path / f"{name}.parquet"))
    counts = forum.ingest_forum_dump(spark, str(tmp_path)).collect()
    assert [(r.rows_read, r.rows_stored, r.bad_rows) for r in counts] == [(22, 20, 2)] * 4
    for name, schema in forum.FORUM_SCHEMAS.items():
        assert [f.dataType for f in spark.table(name).schema] == [f.dataType for f in schema]


@pytest.fixture(scope="module")
def separable(spark):
    return spark.range(400).select("id", (F.col("id") % 2).cast("int").alias("label"),
                                   ((F.col("id") % 2) * 10 + F.col("id") % 7).cast("double").alias("x"),
                                   (F.col("id") % 3).cast("double").alias("y"))


@pytest.mark.parametrize("kind, params", [("tree", {}), ("forest", {"trees": 5}), ("forest", {"trees": 5, "fit_rows": 60}),
                                          ("boosted", {"rounds": 3})])
def test_tree_models_find_the_feature_that_decides(separable, kind, params):
    got = dict(survival.fitted_model_summary(separable, "id", ["x", "y"], kind, **params).collect())
    assert got["test_accuracy"] == got["test_auc"] == 1.0 and got["nodes"] >= 3
    assert got["importance_x"] > 0.9 > got["importance_y"]


def test_compared_models_share_one_split(separable):
    rows = survival.compare_models(separable, "id", "x", boosted_rounds=2).collect()
    assert {r.model for r in rows} == {"logistic", "tree", "forest", "boosted"}
    assert all(r.auc == 1.0 for r in rows)


@pytest.mark.parametrize("buckets", [2, 7, 64, 2000])
@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_with_any_number_of_buckets(spark, buckets, descending):
    values = [(k * 37 % 501, k % 5) for k in range(501)]
    got = ordered.running_totals(spark.createDataFrame(values, "v long, n long"), "v", ["n"], descending=descending,
                                 buckets=buckets).collect()
    want = {v: sum(m for w, m in values if (w > v if descending else w < v)) for v, _ in values}
    assert {r.v: r.n_before for r in got} == want and len(got) == len(values)
