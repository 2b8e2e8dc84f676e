"""House-sale analyses: prices by zip code and year, trends, grade mixes and profiles.

Input columns: ``id``, ``date`` (text starting with the year, e.g. ``20140513T000000``),
``price``, ``bedrooms``, ``bathrooms``, ``sqft_living``, ``sqft_lot``, ``floors``,
``grade``, ``sqft_basement``, ``yr_built``, ``yr_renovated`` (0 = never), ``zipcode``.
Every row counts, repeated exports included; NULL prices are skipped by statistics.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import case_label, floor_to, substring_number
from quarry.operators.joins import join_semi
from quarry.operators.ordered import average_rank_table
from quarry.operators.stats import (approx_quantiles, correlation_matrix, describe,
                                    group_median_sd, histogram, kernel_density, linear_trend,
                                    numeric_columns)
from quarry.operators.windows import share_of_group
from quarry.sources.catalog import save_table, stored_row_counts
from quarry.sources.files import read_table

MAIN_MEASURES = ["price", "bedrooms", "bathrooms", "sqft_living", "sqft_lot", "floors",
                 "grade", "yr_built"]


def with_sale_year(houses: DataFrame) -> DataFrame:
    """Add ``year``: the integer of the first four characters of ``date``."""
    return houses.withColumn("year", substring_number("date", 1, 4))


def zip_price_by_year(houses: DataFrame, threshold: int = 280) -> DataFrame:
    """Median and sample deviation of price per zip code and year, for zip codes with
    more than ``threshold`` rows over all years."""
    h = houses if "year" in houses.columns else with_sale_year(houses)
    busy = h.groupBy("zipcode").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > threshold)
    kept = join_semi(h, busy, "zipcode")
    return group_median_sd(kept, ["zipcode", "year"], "price", ("median_price", "sd_price"))


def price_trend_by_basement(houses: DataFrame) -> DataFrame:
    """Least-squares line of price in thousands on living area, with and without a basement."""
    h = houses.withColumn("has_basement", F.col("sqft_basement") > 0)
    return linear_trend(h, "sqft_living", F.col("price") / F.lit(1000.0), ["has_basement"])


def quality_band(grade) -> F.Column:
    """very low (1-4), low (5-7), high (8-10), very high (11 and up); NULL otherwise."""
    g = F.col(grade) if isinstance(grade, str) else grade
    return case_label([((g >= 1) & (g <= 4), "very low"), ((g >= 5) & (g <= 7), "low"),
                       ((g >= 8) & (g <= 10), "high"), (g >= 11, "very high")])


def quality_mix_by_floors(houses: DataFrame) -> DataFrame:
    """Share of each grade band among the houses with each number of floors."""
    counts = (houses.groupBy("floors", quality_band("grade").alias("quality_category"))
              .agg(F.count(F.lit(1)).alias("n")))
    return share_of_group(counts, ["floors"], "n", "percentage")


def lot_vs_living_trend(houses: DataFrame) -> DataFrame:
    """One least-squares line of lot area on living area over all houses."""
    return linear_trend(houses, "sqft_living", "sqft_lot")


def _renovated(houses: DataFrame) -> DataFrame:
    return houses.filter(F.col("yr_renovated") != 0).withColumn("decade", floor_to("yr_renovated", 10))


def renovations_by_decade(houses: DataFrame) -> DataFrame:
    """Renovated sales per renovation decade, most first."""
    return (_renovated(houses).groupBy("decade").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("decade")))


def grade_mix_by_decade(houses: DataFrame) -> DataFrame:
    """Share of each grade among the renovated sales of each renovation decade."""
    counts = _renovated(houses).groupBy("decade", "grade").agg(F.count(F.lit(1)).alias("count"))
    return share_of_group(counts, ["decade"], "count", "percent")


def price_range_by_year_built(houses: DataFrame) -> DataFrame:
    """Minimum, mean and maximum price per construction year, in long form."""
    wide = houses.groupBy("yr_built").agg(F.min("price").alias("min"), F.avg("price").alias("mean"),
                                          F.max("price").alias("max"))
    return wide.unpivot(["yr_built"], ["min", "mean", "max"], "price_type", "price")


def describe_columns(houses: DataFrame) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of every numeric column."""
    return describe(houses, numeric_columns(houses, exclude=["date"]))


def price_histogram(houses: DataFrame) -> DataFrame:
    """Equal-width histogram of prices with an automatic bin width."""
    return histogram(houses, "price")


def price_density_by_grade(houses: DataFrame, grid: int = 200) -> DataFrame:
    """Gaussian kernel density of price per grade on ``grid`` points."""
    return kernel_density(houses, "price", ["grade"], grid=grid, span=3.0)


def house_price_ranks(houses: DataFrame) -> DataFrame:
    """Every sale with its descending price rank over the whole table (ties share the mean)."""
    ranks = average_rank_table(houses, "price", descending=True).withColumnRenamed("rank", "price_rank")
    return houses.join(ranks, "price", "left").select("id", "date", "price", "price_rank")


def house_feature_correlations(houses: DataFrame) -> DataFrame:
    """Pearson correlation of every pair of the main house measures."""
    return correlation_matrix(houses, MAIN_MEASURES)


def zip_price_quantiles_approx(houses: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate price quartiles per zip code from a bounded-memory sketch."""
    return approx_quantiles(houses, "price", [0.25, 0.5, 0.75], ["zipcode"], ["q25", "q50", "q75"],
                            accuracy=accuracy)


def house_price_regression(houses: DataFrame) -> DataFrame:
    """Least-squares model of price on size, quality and age, as (term, value) rows.

    Besides the intercept and coefficients there are ``r_squared``, ``rmse`` and ``rows``. The
    normal equations are summed in one pass; sales without a price are left out.
    """
    features = ["sqft_living", "bathrooms", "floors", "grade", "condition", "age"]
    sales = (with_sale_year(houses).filter(F.col("price").isNotNull())
             .withColumn("age", F.col("year") - F.col("yr_built")))
    rows = VectorAssembler(inputCols=features, outputCol="features").transform(sales).select("features", "price")
    model = LinearRegression(labelCol="price", solver="normal").fit(rows)
    fit = model.summary
    values = {"intercept": model.intercept, **dict(zip(features, model.coefficients.toArray())),
              "r_squared": fit.r2, "rmse": fit.rootMeanSquaredError, "rows": fit.numInstances}
    return houses.sparkSession.createDataFrame([(k, float(v)) for k, v in values.items()], "term string, value double")


def house_report(spark: SparkSession, source_dir: str, threshold: int = 280) -> DataFrame:
    """Derive the sale year, run the seven housing analyses and store each as a table."""
    houses = with_sale_year(read_table(spark, source_dir, "house_sales"))
    results = {
        "zip_price_by_year": zip_price_by_year(houses, threshold),
        "price_trend_by_basement": price_trend_by_basement(houses),
        "quality_mix_by_floors": quality_mix_by_floors(houses),
        "lot_vs_living_trend": lot_vs_living_trend(houses),
        "renovations_by_decade": renovations_by_decade(houses),
        "grade_mix_by_decade": grade_mix_by_decade(houses),
        "price_range_by_year_built": price_range_by_year_built(houses),
    }
    stored = {name: save_table(df, name) for name, df in results.items()}
    return stored_row_counts(spark, stored, "analysis")


def _houses(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "house_sales")


def run_zip_price_by_year(spark, source_dir):
    return zip_price_by_year(_houses(spark, source_dir))


def run_price_trend_by_basement(spark, source_dir):
    return price_trend_by_basement(_houses(spark, source_dir))


def run_quality_mix_by_floors(spark, source_dir):
    return quality_mix_by_floors(_houses(spark, source_dir))


def run_lot_vs_living_trend(spark, source_dir):
    return lot_vs_living_trend(_houses(spark, source_dir))


def run_renovations_by_decade(spark, source_dir):
    return renovations_by_decade(_houses(spark, source_dir))


def run_grade_mix_by_decade(spark, source_dir):
    return grade_mix_by_decade(_houses(spark, source_dir))


def run_price_range_by_year_built(spark, source_dir):
    return price_range_by_year_built(_houses(spark, source_dir))


def run_house_price_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    return house_price_regression(_houses(spark, source_dir))


def run_describe_columns(spark, source_dir):
    return describe_columns(_houses(spark, source_dir))


def run_price_histogram(spark, source_dir):
    return price_histogram(_houses(spark, source_dir))


def run_price_density_by_grade(spark, source_dir):
    return price_density_by_grade(_houses(spark, source_dir))


def run_house_price_ranks(spark, source_dir):
    return house_price_ranks(_houses(spark, source_dir))


def run_house_feature_correlations(spark, source_dir):
    return house_feature_correlations(_houses(spark, source_dir))


def run_zip_price_quantiles_approx(spark, source_dir):
    return zip_price_quantiles_approx(_houses(spark, source_dir))


# The same results stated as SQL (DuckDB dialect) for the housing analyses, over the view house_sales.
ZIP_PRICE_BY_YEAR_SQL = """
WITH h AS (SELECT *, CAST(substr(date, 1, 4) AS INTEGER) AS year FROM house_sales),
z AS (SELECT zipcode FROM h GROUP BY zipcode HAVING count(*) > 280)
SELECT zipcode, year, CAST(quantile_cont(price, 0.5) AS DOUBLE) AS median_price,
       CAST(stddev_samp(price) AS DOUBLE) AS sd_price
FROM h WHERE zipcode IN (SELECT zipcode FROM z) GROUP BY zipcode, year
"""

PRICE_TREND_BY_BASEMENT_SQL = """
SELECT sqft_basement > 0 AS has_basement,
       CASE WHEN regr_sxx(price / 1000.0, sqft_living) > 0
            THEN regr_sxy(price / 1000.0, sqft_living) / regr_sxx(price / 1000.0, sqft_living) END AS slope,
       CASE WHEN regr_sxx(price / 1000.0, sqft_living) > 0
            THEN regr_avgy(price / 1000.0, sqft_living) - regr_sxy(price / 1000.0, sqft_living)
                 / regr_sxx(price / 1000.0, sqft_living) * regr_avgx(price / 1000.0, sqft_living) END AS intercept,
       CAST(regr_count(price / 1000.0, sqft_living) AS BIGINT) AS n
FROM house_sales GROUP BY 1
"""

QUALITY_MIX_BY_FLOORS_SQL = """
WITH b AS (SELECT floors, CASE WHEN grade BETWEEN 1 AND 4 THEN 'very low'
                               WHEN grade BETWEEN 5 AND 7 THEN 'low'
                               WHEN grade BETWEEN 8 AND 10 THEN 'high'
                               WHEN grade >= 11 THEN 'very high' END AS quality_category
           FROM house_sales),
c AS (SELECT floors, quality_category, count(*) AS n FROM b GROUP BY 1, 2)
SELECT floors, quality_category, CAST(n AS BIGINT) AS n,
       100.0 * n / sum(n) OVER (PARTITION BY floors) AS percentage FROM c
"""

LOT_VS_LIVING_TREND_SQL = """
SELECT CASE WHEN regr_sxx(sqft_lot, sqft_living) > 0
            THEN regr_sxy(sqft_lot, sqft_living) / regr_sxx(sqft_lot, sqft_living) END AS slope,
       CASE WHEN regr_sxx(sqft_lot, sqft_living) > 0
            THEN regr_avgy(sqft_lot, sqft_living) - regr_sxy(sqft_lot, sqft_living)
                 / regr_sxx(sqft_lot, sqft_living) * regr_avgx(sqft_lot, sqft_living) END AS intercept,
       CAST(regr_count(sqft_lot, sqft_living) AS BIGINT) AS n
FROM house_sales
"""

RENOVATIONS_BY_DECADE_SQL = """
SELECT CAST(floor(yr_renovated / 10) * 10 AS INTEGER) AS decade, CAST(count(*) AS BIGINT) AS n
FROM house_sales WHERE yr_renovated <> 0 GROUP BY 1 ORDER BY n DESC, decade
"""

GRADE_MIX_BY_DECADE_SQL = """
WITH c AS (SELECT CAST(floor(yr_renovated / 10) * 10 AS INTEGER) AS decade, grade, count(*) AS n
           FROM house_sales WHERE yr_renovated <> 0 GROUP BY 1, 2)
SELECT decade, grade, CAST(n AS BIGINT) AS count,
       100.0 * n / sum(n) OVER (PARTITION BY decade) AS percent FROM c
"""

PRICE_RANGE_BY_YEAR_BUILT_SQL = """
WITH w AS (SELECT yr_built, min(price) AS mn, avg(price) AS av, max(price) AS mx
           FROM house_sales GROUP BY yr_built)
SELECT yr_built, 'min' AS price_type, mn AS price FROM w
UNION ALL SELECT yr_built, 'mean', av FROM w
UNION ALL SELECT yr_built, 'max', mx FROM w
"""

HOUSE_PRICE_RANKS_SQL = """
SELECT id, date, price,
       CASE WHEN price IS NOT NULL THEN
         rank() OVER (ORDER BY price DESC NULLS LAST)
         + (count(*) OVER (PARTITION BY price) - 1) / 2.0 END AS price_rank
FROM house_sales
"""

HOUSE_FEATURE_CORRELATIONS_SQL = """
WITH names AS (SELECT unnest(['price','bedrooms','bathrooms','sqft_living','sqft_lot','floors',
                              'grade','yr_built']) AS col),
l AS (SELECT a.col AS col_a, b.col AS col_b FROM names a CROSS JOIN names b),
v AS (SELECT row_number() OVER () AS rid, CAST(price AS DOUBLE) AS price,
             CAST(bedrooms AS DOUBLE) AS bedrooms, CAST(bathrooms AS DOUBLE) AS bathrooms,
             CAST(sqft_living AS DOUBLE) AS sqft_living, CAST(sqft_lot AS DOUBLE) AS sqft_lot,
             CAST(floors AS DOUBLE) AS floors, CAST(grade AS DOUBLE) AS grade,
             CAST(yr_built AS DOUBLE) AS yr_built FROM house_sales),
u AS (UNPIVOT v ON price, bedrooms, bathrooms, sqft_living, sqft_lot, floors, grade, yr_built
      INTO NAME col VALUE val),
p AS (SELECT a.col AS col_a, b.col AS col_b, a.val AS x, b.val AS y
      FROM u a JOIN u b ON a.rid = b.rid)
SELECT l.col_a, l.col_b,
       CASE WHEN l.col_a = l.col_b THEN CASE WHEN var_pop(p.x) > 0 THEN 1.0 END
            WHEN var_pop(p.x) > 0 AND var_pop(p.y) > 0 THEN corr(p.y, p.x) END AS corr
FROM l LEFT JOIN p ON p.col_a = l.col_a AND p.col_b = l.col_b
GROUP BY l.col_a, l.col_b
"""

DESCRIBE_COLUMNS_SQL = """
WITH u AS (UNPIVOT (SELECT COLUMNS(* EXCLUDE (date))::DOUBLE FROM house_sales)
           ON COLUMNS(*) INTO NAME "column" VALUE v)
SELECT "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
       max(v) AS max
FROM u GROUP BY "column"
"""

PRICE_HISTOGRAM_SQL = """
WITH x AS (SELECT price AS v FROM house_sales WHERE price IS NOT NULL),
s AS (SELECT count(*) AS n, min(v) AS mn, max(v) AS mx, quantile_cont(v, 0.25) AS q1,
             quantile_cont(v, 0.75) AS q3 FROM x),
w AS (SELECT *, mx - mn AS rng, (mx - mn) / (log2(n) + 1) AS sturges,
             2 * (q3 - q1) * pow(n, -1.0 / 3) AS fd FROM s),
b AS (SELECT *, CASE WHEN rng > 0 THEN greatest(1, CAST(ceil(rng / CASE WHEN q3 - q1 > 0
                     THEN least(sturges, fd) ELSE sturges END) AS INTEGER)) ELSE 1 END AS bins FROM w),
g AS (SELECT unnest(range(1, bins + 1)) AS i, mn, mx, rng, bins FROM b),
c AS (SELECT CASE WHEN b.rng > 0 THEN least(CAST(floor((x.v - b.mn) / (b.rng / b.bins)) AS INTEGER) + 1, b.bins)
                  ELSE 1 END AS bin, count(*) AS n FROM x, b GROUP BY 1)
SELECT CAST(g.i AS INTEGER) AS bin, g.mn + (g.i - 1) * (g.rng / g.bins) AS lo,
       CASE WHEN g.i = g.bins THEN g.mx ELSE g.mn + g.i * (g.rng / g.bins) END AS hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM g LEFT JOIN c ON c.bin = g.i
"""

PRICE_DENSITY_BY_GRADE_SQL = """
WITH x AS (SELECT grade, price FROM house_sales WHERE price IS NOT NULL),
s AS (SELECT grade, count(*) AS n, stddev_samp(price) AS sd, min(price) AS mn, max(price) AS mx
      FROM x GROUP BY grade HAVING count(*) >= 2 AND stddev_samp(price) > 0),
b AS (SELECT *, sd * pow(n, -0.2) AS h FROM s),
g AS (SELECT grade, n, h, mn - 3 * h AS lo, mx + 3 * h AS hi, unnest(range(1, 201)) AS point FROM b),
v AS (SELECT grade, n, h, point, lo + (point - 1) * (hi - lo) / 199 AS value FROM g)
SELECT v.grade, CAST(v.point AS INTEGER) AS point, v.value,
       sum(exp(-0.5 * ((v.value - x.price) / v.h) * ((v.value - x.price) / v.h)))
         / sqrt(2 * pi()) / (v.n * v.h) AS density
FROM v JOIN x ON x.grade = v.grade
GROUP BY v.grade, v.point, v.value, v.n, v.h
"""
