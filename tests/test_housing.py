import numpy as np
import pandas as pd
import pytest

from quarry.plans import housing
from tests.oracle import assert_same_rows

SQL_CASES = [
    ("run_zip_price_by_year", "ZIP_PRICE_BY_YEAR_SQL", False),
    ("run_price_trend_by_basement", "PRICE_TREND_BY_BASEMENT_SQL", False),
    ("run_quality_mix_by_floors", "QUALITY_MIX_BY_FLOORS_SQL", False),
    ("run_lot_vs_living_trend", "LOT_VS_LIVING_TREND_SQL", False),
    ("run_renovations_by_decade", "RENOVATIONS_BY_DECADE_SQL", True),
    ("run_grade_mix_by_decade", "GRADE_MIX_BY_DECADE_SQL", False),
    ("run_price_range_by_year_built", "PRICE_RANGE_BY_YEAR_BUILT_SQL", False),
    ("run_house_price_ranks", "HOUSE_PRICE_RANKS_SQL", False),
    ("run_house_feature_correlations", "HOUSE_FEATURE_CORRELATIONS_SQL", False),
    ("run_describe_columns", "DESCRIBE_COLUMNS_SQL", False),
    ("run_price_histogram", "PRICE_HISTOGRAM_SQL", False),
    ("run_price_density_by_grade", "PRICE_DENSITY_BY_GRADE_SQL", False),
]


@pytest.mark.parametrize("fn,sql,ordered", SQL_CASES)
def test_housing_matches_sql(spark, sf001, fn, sql, ordered):
    n = assert_same_rows(getattr(housing, fn)(spark, sf001), getattr(housing, sql), sf001,
                         ordered=ordered)
    assert n > 0


@pytest.fixture(scope="module")
def houses_pd(sf001):
    return pd.read_parquet(f"{sf001}/house_sales.parquet")


def test_describe_matches_pandas(spark, sf001, houses_pd):
    got = {r.column: r for r in housing.run_describe_columns(spark, sf001).collect()}
    cols = [c for c in houses_pd.columns if c != "date"]
    assert set(got) == set(cols)
    for c in cols:
        s = houses_pd[c].dropna().astype(float)
        r = got[c]
        assert r["count"] == len(s)
        assert r["mean"] == pytest.approx(s.mean())
        assert r["std"] == pytest.approx(s.std(ddof=1))
        for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            assert r[name] == pytest.approx(np.quantile(s, p))
        assert (r["min"], r["max"]) == (s.min(), s.max())


def test_histogram_matches_numpy_rule(spark, sf001, houses_pd):
    s = houses_pd.price.dropna().to_numpy()
    n, rng = len(s), s.max() - s.min()
    iqr = np.quantile(s, 0.75) - np.quantile(s, 0.25)
    width = rng / (np.log2(n) + 1)
    if iqr > 0:
        width = min(width, 2 * iqr * n ** (-1 / 3))
    bins = max(1, int(np.ceil(rng / width)))
    counts, _ = np.histogram(s, bins=bins, range=(s.min(), s.max()))
    rows = housing.run_price_histogram(spark, sf001).orderBy("bin").collect()
    assert [r["count"] for r in rows] == counts.tolist()
    assert sum(r["count"] for r in rows) == n


def test_density_matches_numpy(spark, sf001, houses_pd):
    rows = housing.run_price_density_by_grade(spark, sf001).collect()
    got = {(r.grade, r.point): (r.value, r.density) for r in rows}
    for grade, grp in houses_pd.dropna(subset=["price"]).groupby("grade"):
        x = grp.price.to_numpy()
        if len(x) < 2 or x.std(ddof=1) == 0:
            assert not any(k[0] == grade for k in got)
            continue
        h = x.std(ddof=1) * len(x) ** (-0.2)
        g = np.linspace(x.min() - 3 * h, x.max() + 3 * h, 200)
        dens = np.exp(-0.5 * ((g[:, None] - x[None, :]) / h) ** 2).sum(1) / (len(x) * h * np.sqrt(2 * np.pi))
        for i in (0, 57, 199):
            v, d = got[(grade, i + 1)]
            assert v == pytest.approx(g[i]) and d == pytest.approx(dens[i], rel=1e-9, abs=1e-300)


def test_approx_quantiles_within_rank_tolerance(spark, sf001, houses_pd):
    rows = housing.run_zip_price_quantiles_approx(spark, sf001).collect()
    for r in rows:
        s = np.sort(houses_pd.loc[houses_pd.zipcode == r.zipcode, "price"].dropna().to_numpy())
        assert r.n == len(s)
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            ranks = np.nonzero(s == q)[0]
            assert len(ranks) and min(abs(ranks + 1 - p * len(s))) <= max(1, 0.01 * len(s))


def test_average_rank_ties(spark):
    df = spark.createDataFrame([(1, 3.0), (2, 2.0), (3, 2.0), (4, 1.0), (5, None)], "id long, price double")
    df = df.withColumn("date", df.id.cast("string"))
    got = {r.id: r.price_rank for r in housing.house_price_ranks(df).collect()}
    assert got == {1: 1.0, 2: 2.5, 3: 2.5, 4: 4.0, 5: None}


def test_zip_threshold_is_strict(spark):
    rows = [(1, "20140101T000000", 100.0 * i) for i in range(3)] + [(2, "20150101T000000", 5.0)] * 2
    df = spark.createDataFrame(rows, "zipcode int, date string, price double")
    got = {(r.zipcode, r.year): (r.median_price, r.sd_price) for r in housing.zip_price_by_year(df, 2).collect()}
    assert got == {(1, 2014): (100.0, 100.0)}
