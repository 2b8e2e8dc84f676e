import pandas as pd
import pytest

from quarry.plans import indicators
from tests.oracle import assert_same_rows

SQL_CASES = [
    ("run_indicator_summary", "INDICATOR_SUMMARY_SQL", False),
    ("run_gdp_median_split", "GDP_MEDIAN_SPLIT_SQL", False),
    ("run_score_box_by_gdp_class", "SCORE_BOX_BY_GDP_CLASS_SQL", False),
    ("run_indicator_ranks", "INDICATOR_RANKS_SQL", False),
    ("run_score_extremes", "SCORE_EXTREMES_SQL", True),
    ("run_rich_but_unhappy", "RICH_BUT_UNHAPPY_SQL", False),
    ("run_wellbeing_ranking", "WELLBEING_RANKING_SQL", True),
    ("run_indicator_correlations", "INDICATOR_CORRELATIONS_SQL", False),
]


@pytest.mark.parametrize("fn,sql,ordered", SQL_CASES)
def test_indicators_match_sql(spark, sf001, fn, sql, ordered):
    assert_same_rows(getattr(indicators, fn)(spark, sf001), getattr(indicators, sql), sf001,
                     ordered=ordered)


def test_correlations_match_pandas(spark, sf001):
    pdf = pd.read_parquet(f"{sf001}/country_scores.parquet")
    cols = ["score"] + indicators.FACTORS
    expected = pdf[cols].corr()
    rows = indicators.run_indicator_correlations(spark, sf001).collect()
    assert len(rows) == 49
    for r in rows:
        assert r["corr"] == pytest.approx(expected.loc[r.col_a, r.col_b])


def test_median_ties_are_low(spark):
    df = spark.createDataFrame([("a", 1.0, 5.0), ("b", 2.0, 3.0), ("c", 2.0, 3.9), ("d", 3.0, 3.0),
                                ("e", None, 2.0)],
                               "country_or_region string, gdp_per_capita double, score double")
    got = {r.country: r.gdp_category for r in indicators.gdp_median_split(df).collect()}
    assert got == {"a": "Low", "b": "Low", "c": "Low", "d": "High", "e": "Low"}
    assert [r.country for r in indicators.rich_but_unhappy(df).collect()] == ["d"]
