"""Country indicator analyses over one row per country with a survey score and six factors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import weighted_index
from quarry.operators.ordered import average_rank_table, exact_quantiles
from quarry.operators.stats import box_stats, column_stats, correlation_matrix
from quarry.sources.catalog import save_table, stored_row_counts
from quarry.sources.files import read_table

COUNTRY = "country_or_region"
FACTORS = ["gdp_per_capita", "social_support", "healthy_life_expectancy",
           "freedom_to_make_life_choices", "generosity", "perceptions_of_corruption"]
# Weights of the well-being index, in the order they are summed.
WELLBEING_WEIGHTS = {"score": 0.3, "freedom_to_make_life_choices": 0.2, "generosity": 0.2,
                     "social_support": 0.3}


def indicator_summary(df: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of each factor."""
    return column_stats(df, FACTORS, name="indicator").select("indicator", "mean", "sd")


def indicator_correlations(df: DataFrame) -> DataFrame:
    """Pearson correlations of the score and the six factors, 7 x 7 in long form."""
    return correlation_matrix(df, ["score"] + FACTORS)


def with_gdp_category(df: DataFrame) -> DataFrame:
    """Add ``gdp_category``: High when GDP is strictly above the median, else Low."""
    med = exact_quantiles(df, "gdp_per_capita", [0.5], names=["_median"]).drop("n")
    high = F.coalesce(F.col("gdp_per_capita") > F.col("_median"), F.lit(False))
    return (df.crossJoin(F.broadcast(med))
            .withColumn("gdp_category", F.when(high, "High").otherwise("Low")).drop("_median"))


def gdp_median_split(df: DataFrame) -> DataFrame:
    return with_gdp_category(df).select(F.col(COUNTRY).alias("country"), "gdp_category")


def score_box_by_gdp_class(df: DataFrame) -> DataFrame:
    """Box-plot statistics of the score within the High and Low GDP classes."""
    return box_stats(with_gdp_category(df), "score", ["gdp_category"])


def indicator_ranks(df: DataFrame) -> DataFrame:
    """Descending average ranks of GDP, health and freedom."""
    out = df.select(COUNTRY, "gdp_per_capita", "healthy_life_expectancy", "freedom_to_make_life_choices")
    for col, name in (("gdp_per_capita", "gdp_rank"), ("healthy_life_expectancy", "health_rank"),
                      ("freedom_to_make_life_choices", "freedom_rank")):
        ranks = average_rank_table(df, col, descending=True).withColumnRenamed("rank", name)
        out = out.join(ranks, col, "left")
    return out.select(F.col(COUNTRY).alias("country"), "gdp_rank", "health_rank", "freedom_rank")


def score_extremes(df: DataFrame, hi: float = 7.0, lo: float = 3.5) -> DataFrame:
    """Countries above ``hi`` (side top, best first) and below ``lo`` (side bottom, worst first)."""
    side = F.when(F.col("score") > hi, "top").when(F.col("score") < lo, "bottom")
    out = df.select(side.alias("side"), F.col(COUNTRY).alias("country"), "score",
                    F.col("gdp_per_capita").alias("gdp"), "social_support").filter(F.col("side").isNotNull())
    order = F.when(F.col("side") == "top", -F.col("score")).otherwise(F.col("score"))
    return out.orderBy(F.when(F.col("side") == "top", 0).otherwise(1), order, "country")


def rich_but_unhappy(df: DataFrame, below: float = 4.0) -> DataFrame:
    """High-GDP countries scoring strictly below ``below``."""
    return (with_gdp_category(df).filter((F.col("gdp_category") == "High") & (F.col("score") < below))
            .select(F.col(COUNTRY).alias("country")))


def wellbeing_ranking(df: DataFrame, k: int = 10, country: str | None = None) -> DataFrame:
    """Weighted well-being index; the top ``k`` (ties by name), or one named country."""
    out = df.select(F.col(COUNTRY).alias("country"), "score", F.col("gdp_per_capita").alias("gdp"),
                    weighted_index(WELLBEING_WEIGHTS).alias("wellbeing_index"),
                    F.col("freedom_to_make_life_choices").alias("freedom"), "generosity")
    if country is not None:
        return out.filter(F.col("country") == country)
    return out.orderBy(F.col("wellbeing_index").desc_nulls_last(), "country").limit(k)


def country_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the eight indicator analyses and store each as a table named after it."""
    df = read_table(spark, source_dir, "country_scores")
    results = {
        "indicator_summary": indicator_summary(df),
        "indicator_correlations": indicator_correlations(df),
        "gdp_median_split": gdp_median_split(df),
        "score_box_by_gdp_class": score_box_by_gdp_class(df),
        "indicator_ranks": indicator_ranks(df),
        "score_extremes": score_extremes(df),
        "rich_but_unhappy": rich_but_unhappy(df),
        "wellbeing_ranking": wellbeing_ranking(df),
    }
    stored = {name: save_table(res, name) for name, res in results.items()}
    return stored_row_counts(spark, stored, "analysis")


def _scores(spark, source_dir):
    return read_table(spark, source_dir, "country_scores")


def run_indicator_summary(spark, source_dir):
    return indicator_summary(_scores(spark, source_dir))


def run_indicator_correlations(spark, source_dir):
    return indicator_correlations(_scores(spark, source_dir))


def run_gdp_median_split(spark, source_dir):
    return gdp_median_split(_scores(spark, source_dir))


def run_score_box_by_gdp_class(spark, source_dir):
    return score_box_by_gdp_class(_scores(spark, source_dir))


def run_indicator_ranks(spark, source_dir):
    return indicator_ranks(_scores(spark, source_dir))


def run_score_extremes(spark, source_dir):
    return score_extremes(_scores(spark, source_dir))


def run_rich_but_unhappy(spark, source_dir):
    return rich_but_unhappy(_scores(spark, source_dir))


def run_wellbeing_ranking(spark, source_dir):
    return wellbeing_ranking(_scores(spark, source_dir))


# The same results stated as SQL (DuckDB dialect) over the view country_scores.
INDICATOR_SUMMARY_SQL = """
UNPIVOT (SELECT gdp_per_capita, social_support, healthy_life_expectancy,
                freedom_to_make_life_choices, generosity, perceptions_of_corruption FROM country_scores)
ON COLUMNS(*) INTO NAME indicator VALUE v
"""
INDICATOR_SUMMARY_SQL = f"""
SELECT indicator, avg(v) AS mean, stddev_samp(v) AS sd FROM ({INDICATOR_SUMMARY_SQL}) GROUP BY indicator
"""

GDP_MEDIAN_SPLIT_SQL = """
SELECT country_or_region AS country,
       CASE WHEN gdp_per_capita > (SELECT median(gdp_per_capita) FROM country_scores)
            THEN 'High' ELSE 'Low' END AS gdp_category
FROM country_scores
"""

SCORE_BOX_BY_GDP_CLASS_SQL = f"""
WITH c AS ({GDP_MEDIAN_SPLIT_SQL}),
s AS (SELECT c.gdp_category, t.score FROM country_scores t JOIN c ON c.country = t.country_or_region
      WHERE t.score IS NOT NULL),
q AS (SELECT gdp_category, count(*) AS n, quantile_cont(score, 0.25) AS q1,
             quantile_cont(score, 0.5) AS median, quantile_cont(score, 0.75) AS q3
      FROM s GROUP BY gdp_category)
SELECT q.gdp_category, CAST(q.n AS BIGINT) AS n, q.q1, q.median, q.q3,
       min(s.score) FILTER (WHERE s.score >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(s.score) FILTER (WHERE s.score <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       CAST(count(*) FILTER (WHERE s.score < q.q1 - 1.5 * (q.q3 - q.q1)
                             OR s.score > q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT) AS outliers
FROM q JOIN s USING (gdp_category)
GROUP BY q.gdp_category, q.n, q.q1, q.median, q.q3
"""

INDICATOR_RANKS_SQL = """
SELECT country_or_region AS country,
  CASE WHEN gdp_per_capita IS NOT NULL THEN rank() OVER (ORDER BY gdp_per_capita DESC NULLS LAST)
       + (count(*) OVER (PARTITION BY gdp_per_capita) - 1) / 2.0 END AS gdp_rank,
  CASE WHEN healthy_life_expectancy IS NOT NULL THEN rank() OVER (ORDER BY healthy_life_expectancy DESC NULLS LAST)
       + (count(*) OVER (PARTITION BY healthy_life_expectancy) - 1) / 2.0 END AS health_rank,
  CASE WHEN freedom_to_make_life_choices IS NOT NULL THEN rank() OVER (ORDER BY freedom_to_make_life_choices DESC NULLS LAST)
       + (count(*) OVER (PARTITION BY freedom_to_make_life_choices) - 1) / 2.0 END AS freedom_rank
FROM country_scores
"""

SCORE_EXTREMES_SQL = """
SELECT side, country, score, gdp, social_support FROM (
  SELECT CASE WHEN score > 7 THEN 'top' ELSE 'bottom' END AS side, country_or_region AS country,
         score, gdp_per_capita AS gdp, social_support FROM country_scores WHERE score > 7 OR score < 3.5)
ORDER BY CASE WHEN side = 'top' THEN 0 ELSE 1 END,
         CASE WHEN side = 'top' THEN -score ELSE score END, country
"""

RICH_BUT_UNHAPPY_SQL = f"""
SELECT c.country FROM ({GDP_MEDIAN_SPLIT_SQL}) c JOIN country_scores t ON t.country_or_region = c.country
WHERE c.gdp_category = 'High' AND t.score < 4
"""

WELLBEING_RANKING_SQL = """
SELECT country_or_region AS country, score, gdp_per_capita AS gdp,
       score * 0.3 + freedom_to_make_life_choices * 0.2 + generosity * 0.2 + social_support * 0.3
         AS wellbeing_index,
       freedom_to_make_life_choices AS freedom, generosity
FROM country_scores ORDER BY wellbeing_index DESC NULLS LAST, country LIMIT 10
"""

INDICATOR_CORRELATIONS_SQL = """
WITH names AS (SELECT unnest(['score', 'gdp_per_capita', 'social_support', 'healthy_life_expectancy',
                              'freedom_to_make_life_choices', 'generosity',
                              'perceptions_of_corruption']) AS col),
l AS (SELECT a.col AS col_a, b.col AS col_b FROM names a CROSS JOIN names b),
v AS (SELECT row_number() OVER () AS rid, score, gdp_per_capita, social_support, healthy_life_expectancy,
             freedom_to_make_life_choices, generosity, perceptions_of_corruption FROM country_scores),
u AS (UNPIVOT v ON COLUMNS(* EXCLUDE (rid)) INTO NAME col VALUE val),
p AS (SELECT a.col AS col_a, b.col AS col_b, a.val AS x, b.val AS y FROM u a JOIN u b ON a.rid = b.rid)
SELECT l.col_a, l.col_b,
       CASE WHEN l.col_a = l.col_b THEN CASE WHEN var_pop(p.x) > 0 THEN 1.0 END
            WHEN var_pop(p.x) > 0 AND var_pop(p.y) > 0 THEN corr(p.y, p.x) END AS corr
FROM l LEFT JOIN p ON p.col_a = l.col_a AND p.col_b = l.col_b
GROUP BY l.col_a, l.col_b
"""
