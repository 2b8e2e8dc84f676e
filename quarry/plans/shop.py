"""Bike-shop order analyses over orders, order items, customers and products.

``shipped_date`` arrives as text: ``yyyy-MM-dd``, or the text ``NULL`` when the order
never shipped. Money is exact decimal; discounts are fractions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import (days_between, email_domain, month_text, quarter_of, weekday_name,
                              year_text)
from quarry.operators.ordered import exact_quantiles
from quarry.operators.reshape import pivot_wide
from quarry.operators.windows import top_per_group
from quarry.sources.catalog import save_results, save_table, stored_row_counts
from quarry.sources.files import read_table
from quarry.session import job_dir

NOT_SHIPPED = "NULL"
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"


def shipped_on(orders: DataFrame) -> F.Column:
    """``shipped_date`` as a date: NULL for the text NULL or anything that is not a date."""
    text = F.col("shipped_date")
    return F.when(text.rlike(DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def clean_orders(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed orders and the rows whose shipping text is neither a date nor ``NULL``."""
    parsed = orders.withColumn("_shipped", shipped_on(orders))
    bad = F.col("shipped_date").isNotNull() & (F.col("shipped_date") != NOT_SHIPPED) & \
        F.col("_shipped").isNull()
    clean = parsed.select("order_id", "customer_id", "order_status", "order_date", "required_date",
                          F.col("_shipped").alias("shipped_date"),
                          days_between("_shipped", "order_date").alias("days_to_ship"),
                          "store_id", "staff_id")
    quarantine = parsed.filter(bad).drop("_shipped")
    return clean, quarantine


def bike_orders_clean(spark: SparkSession, source_dir: str, name: str = "shop_orders_clean") -> DataFrame:
    """Store the typed orders as table ``name`` and the bad rows as ``<name>_quarantine``."""
    clean, quarantine = clean_orders(read_table(spark, source_dir, "shop_orders"))
    save_table(quarantine, f"{name}_quarantine")
    return save_table(clean, name)


def quarterly_best_sellers(items: DataFrame, orders: DataFrame, customers: DataFrame,
                           products: DataFrame) -> DataFrame:
    """Products with the most units per year, quarter and customer state (ties kept)."""
    o = orders.select("order_id", "customer_id", year_text("order_date").alias("year"),
                      quarter_of("order_date").alias("quarter"))
    c = customers.select("customer_id", "state")
    lines = items.select("order_id", "product_id", "quantity").join(o, "order_id", "left") \
        .join(c, "customer_id", "left")
    units = (lines.groupBy("year", "quarter", "state", "product_id")
             .agg(F.sum("quantity").cast("bigint").alias("units")))
    best = top_per_group(units, ["year", "quarter", "state"], "units")
    p = products.select("product_id", "product_name", "model_year")
    return best.join(p, "product_id", "left").select(
        "year", "quarter", "state", "product_id", "units", "product_name", "model_year")


def unfulfilled_rate(orders: DataFrame) -> DataFrame:
    """Percentage of orders never shipped, by year and month of the required date."""
    return (orders.groupBy(year_text("required_date").alias("year"),
                           month_text("required_date").alias("month"))
            .agg((F.count_if(F.col("shipped_date") == NOT_SHIPPED) * F.lit(100.0)
                  / F.count(F.lit(1))).alias("percent")))


def top_revenue_product(items: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Per order year, the products with the highest net revenue (ties kept), by catalogue name.

    Items match the catalogue on both product id and list price, so an item sold off
    the catalogue price has no name.
    """
    revenue = (F.col("list_price") - F.col("list_price") * F.col("discount")) * F.col("quantity")
    lines = (items.join(orders.select("order_id", year_text("order_date").alias("year")),
                        "order_id", "left")
             .select("product_id", "list_price", "year", revenue.alias("revenue")))
    totals = lines.groupBy("product_id", "year").agg(F.sum("revenue").alias("revenue"))
    kept = top_per_group(totals, ["year"], "revenue").select("product_id", "year")
    kept_lines = lines.join(kept, [lines["product_id"] == kept["product_id"],
                                   lines["year"].eqNullSafe(kept["year"])], "left_semi")
    names = products.select("product_id", "list_price", "product_name")
    return (kept_lines.join(names, ["product_id", "list_price"], "left")
            .select("year", "product_name").distinct())


def most_active_customers(orders: DataFrame) -> DataFrame:
    """Per year, the largest order count of one customer and how many customers reached it.

    A NULL customer id counts as one customer.
    """
    per = orders.groupBy("customer_id", year_text("order_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n"))
    best = per.groupBy(F.col("year").alias("_year")).agg(F.max("n").alias("number_of_orders"))
    return (per.join(best, F.col("year").eqNullSafe(F.col("_year")))
            .filter(F.col("n") == F.col("number_of_orders"))
            .groupBy("year", "number_of_orders")
            .agg(F.count(F.lit(1)).alias("number_of_customers")))


def top_email_domain(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per year, the e-mail domains that placed the most orders (ties kept)."""
    joined = orders.select("customer_id", "order_date").join(
        customers.select("customer_id", "email"), "customer_id", "left")
    counts = (joined.groupBy(year_text("order_date").alias("year"),
                             email_domain("email").alias("domain"))
              .agg(F.count(F.lit(1)).alias("count")))
    return top_per_group(counts, ["year"], "count")


def daily_order_stats(orders: DataFrame) -> DataFrame:
    """Orders per day summarised per year and quarter: min, max and interpolated median."""
    daily = (orders.groupBy("order_date").agg(F.count(F.lit(1)).alias("n"))
             .select(year_text("order_date").alias("year"),
                     quarter_of("order_date", labelled=True).alias("quarter"), "n"))
    mm = daily.groupBy("year", "quarter").agg(F.min("n").alias("min"), F.max("n").alias("max"))
    med = exact_quantiles(daily, "n", [0.5], ["year", "quarter"], names=["median"]).drop("n")
    return mm.join(med, ["year", "quarter"]).select("year", "quarter", "min", "max", "median")


def shipping_days_by_state(orders: DataFrame, customers: DataFrame,
                           states: Sequence[str] | None = None) -> DataFrame:
    """Mean days from order to shipment per order year, one column per customer state.

    States are trimmed and upper-cased. Pass ``states`` to fix the columns; otherwise
    they are discovered from the data (one extra job, bounded by the number of states).
    """
    c = customers.select("customer_id", F.upper(F.trim("state")).alias("state"))
    joined = orders.join(c, "customer_id").select(
        year_text("order_date").alias("year"), "state",
        days_between(shipped_on(orders), "order_date").alias("days"))
    if states is None:
        states = sorted(r.state for r in c.select("state").distinct().collect() if r.state is not None)
    return pivot_wide(joined, ["year"], "state", F.avg(F.col("days").cast("double")), levels=states)


def weekday_discount(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Quantity-weighted mean discount percentage per product and order weekday."""
    joined = items.join(orders.select("order_id", "order_date"), "order_id", "full")
    lp, d = F.col("list_price").cast("double"), F.col("discount").cast("double")
    pct = F.try_divide(lp - lp * (F.lit(1.0) - d), lp) * F.lit(100)
    return (joined.select("product_id", weekday_name("order_date").alias("day_of_week"),
                          pct.alias("pct"), "quantity")
            .groupBy("product_id", "day_of_week")
            .agg(F.try_divide(F.sum(F.col("pct") * F.col("quantity")), F.sum("quantity"))
                 .alias("average_discount")))


def customer_category_matrix(orders: DataFrame, items: DataFrame, products: DataFrame,
                             customers: DataFrame, categories: Sequence[str] | None = None) -> DataFrame:
    """Units per customer and product category (0 if none) and ``newest``: units whose
    model year equals the order year.

    Full joins keep customers without orders (a row of zeros) and items without a
    customer (the NULL customer row); items sold off the catalogue price have no
    category and are counted under ``unknown``.
    """
    p = products.select("product_id", "list_price", "category_name", "model_year")
    lines = (customers.select("customer_id")
             .join(orders.select("order_id", "customer_id", "order_date"), "customer_id", "full")
             .join(items.select("order_id", "product_id", "quantity", "list_price"), "order_id", "full")
             .join(p, ["product_id", "list_price"], "full"))
    if categories is None:
        categories = sorted(r.category_name for r in p.select("category_name").distinct().collect()
                            if r.category_name is not None)
    levels = list(categories) + ["unknown"]
    category = F.coalesce(F.col("category_name"), F.lit("unknown"))
    units = {c: F.coalesce(F.sum(F.when(category == c, F.col("quantity"))), F.lit(0)).cast("bigint")
             for c in levels}
    newest = F.coalesce(F.sum(F.when(F.col("model_year") == F.year("order_date"), F.col("quantity"))),
                        F.lit(0)).cast("bigint")
    # One aggregation computes every category column and ``newest`` in a single pass.
    return lines.groupBy("customer_id").agg(*[u.alias(c) for c, u in units.items()],
                                            newest.alias("newest"))


def _shop(spark, source_dir):
    return (read_table(spark, source_dir, "shop_orders"), read_table(spark, source_dir, "shop_order_items"),
            read_table(spark, source_dir, "shop_customers"), read_table(spark, source_dir, "shop_products"))


def order_analyses(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    orders, items, customers, products = _shop(spark, source_dir)
    return {
        "quarterly_best_sellers": quarterly_best_sellers(items, orders, customers, products),
        "unfulfilled_rate": unfulfilled_rate(orders),
        "top_revenue_product": top_revenue_product(items, products, orders),
        "most_active_customers": most_active_customers(orders),
        "top_email_domain": top_email_domain(orders, customers),
        "daily_order_stats": daily_order_stats(orders),
        "shipping_days_by_state": shipping_days_by_state(orders, customers),
        "customer_category_matrix": customer_category_matrix(orders, items, products, customers),
        "weekday_discount": weekday_discount(items, orders),
    }


def bike_results_bundle(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Write the nine order analyses under ``output`` (by default one lasting
    folder per source, whose earlier bundle is replaced), one folder per result; return the rows written per result."""
    output = output or job_dir(spark, "bike-results", f"{source_dir.rstrip('/')}/shop_orders.parquet")
    folders = save_results(order_analyses(spark, source_dir), output)
    return stored_row_counts(spark, {n: spark.read.parquet(f) for n, f in folders.items()}, "result")


def run_quarterly_best_sellers(spark, source_dir):
    orders, items, customers, products = _shop(spark, source_dir)
    return quarterly_best_sellers(items, orders, customers, products)


def run_unfulfilled_rate(spark, source_dir):
    return unfulfilled_rate(_shop(spark, source_dir)[0])


def run_top_revenue_product(spark, source_dir):
    orders, items, _, products = _shop(spark, source_dir)
    return top_revenue_product(items, products, orders)


def run_most_active_customers(spark, source_dir):
    return most_active_customers(_shop(spark, source_dir)[0])


def run_top_email_domain(spark, source_dir):
    orders, _, customers, _ = _shop(spark, source_dir)
    return top_email_domain(orders, customers)


def run_daily_order_stats(spark, source_dir):
    return daily_order_stats(_shop(spark, source_dir)[0])


def run_shipping_days_by_state(spark, source_dir):
    orders, _, customers, _ = _shop(spark, source_dir)
    return shipping_days_by_state(orders, customers)


def run_weekday_discount(spark, source_dir):
    orders, items, _, _ = _shop(spark, source_dir)
    return weekday_discount(items, orders)


def run_customer_category_matrix(spark, source_dir):
    orders, items, customers, products = _shop(spark, source_dir)
    return customer_category_matrix(orders, items, products, customers)


# The same results stated as SQL (DuckDB dialect) over the shop_* views.
BIKE_ORDERS_CLEAN_SQL = """
SELECT order_id, customer_id, order_status, order_date, required_date,
       CAST(CASE WHEN shipped_date = 'NULL' THEN NULL ELSE try_strptime(shipped_date, '%Y-%m-%d') END AS DATE)
         AS shipped_date,
       CAST(CAST(CASE WHEN shipped_date = 'NULL' THEN NULL ELSE try_strptime(shipped_date, '%Y-%m-%d') END AS DATE)
            - order_date AS INTEGER) AS days_to_ship,
       store_id, staff_id
FROM shop_orders
"""

QUARTERLY_BEST_SELLERS_SQL = """
WITH u AS (SELECT strftime(o.order_date, '%Y') AS year, CAST(quarter(o.order_date) AS INTEGER) AS quarter,
                  c.state, i.product_id, CAST(sum(i.quantity) AS BIGINT) AS units
           FROM shop_order_items i LEFT JOIN shop_orders o ON o.order_id = i.order_id
           LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
           GROUP BY 1, 2, 3, 4),
m AS (SELECT *, max(units) OVER (PARTITION BY year, quarter, state) AS best FROM u)
SELECT m.year, m.quarter, m.state, m.product_id, m.units, p.product_name, p.model_year
FROM m LEFT JOIN shop_products p ON p.product_id = m.product_id WHERE m.units = m.best
"""

UNFULFILLED_RATE_SQL = """
SELECT strftime(required_date, '%Y') AS year, strftime(required_date, '%m') AS month,
       100.0 * count(*) FILTER (WHERE shipped_date = 'NULL') / count(*) AS percent
FROM shop_orders GROUP BY 1, 2
"""

TOP_REVENUE_PRODUCT_SQL = """
WITH l AS (SELECT i.product_id, i.list_price, strftime(o.order_date, '%Y') AS year,
                  (i.list_price - i.list_price * i.discount) * i.quantity AS revenue
           FROM shop_order_items i LEFT JOIN shop_orders o ON o.order_id = i.order_id),
t AS (SELECT product_id, year, sum(revenue) AS revenue FROM l GROUP BY 1, 2),
k AS (SELECT product_id, year FROM (SELECT *, max(revenue) OVER (PARTITION BY year) AS best FROM t)
      WHERE revenue = best)
SELECT DISTINCT l.year, p.product_name
FROM l JOIN k ON k.product_id = l.product_id AND k.year IS NOT DISTINCT FROM l.year
LEFT JOIN shop_products p ON p.product_id = l.product_id AND p.list_price = l.list_price
"""

MOST_ACTIVE_CUSTOMERS_SQL = """
WITH c AS (SELECT customer_id, strftime(order_date, '%Y') AS year, count(*) AS n
           FROM shop_orders GROUP BY 1, 2)
SELECT year, CAST(max(n) AS BIGINT) AS number_of_orders,
       CAST(count(*) FILTER (WHERE n = (SELECT max(n) FROM c c2 WHERE c2.year = c.year)) AS BIGINT)
         AS number_of_customers
FROM c GROUP BY year
"""

TOP_EMAIL_DOMAIN_SQL = """
WITH d AS (SELECT strftime(o.order_date, '%Y') AS year,
                  regexp_replace(c.email, '^.*@(.*)\\.com$', '\\1') AS domain, count(*) AS n
           FROM shop_orders o LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
           GROUP BY 1, 2)
SELECT year, domain, CAST(n AS BIGINT) AS count
FROM (SELECT *, max(n) OVER (PARTITION BY year) AS best FROM d) WHERE n = best
"""

DAILY_ORDER_STATS_SQL = """
WITH d AS (SELECT order_date, count(*) AS n FROM shop_orders GROUP BY order_date)
SELECT strftime(order_date, '%Y') AS year, 'Q' || quarter(order_date) AS quarter,
       CAST(min(n) AS BIGINT) AS min, CAST(max(n) AS BIGINT) AS max,
       CAST(quantile_cont(n, 0.5) AS DOUBLE) AS median
FROM d GROUP BY 1, 2
"""

SHIPPING_DAYS_BY_STATE_SQL = """
WITH j AS (SELECT strftime(o.order_date, '%Y') AS year, upper(trim(c.state)) AS state,
                  CAST(CASE WHEN o.shipped_date = 'NULL' THEN NULL ELSE try_strptime(o.shipped_date, '%Y-%m-%d') END AS DATE)
                  - o.order_date AS days
           FROM shop_orders o JOIN shop_customers c ON c.customer_id = o.customer_id)
SELECT year, avg(days) FILTER (WHERE state = 'CA') AS CA, avg(days) FILTER (WHERE state = 'NY') AS NY,
       avg(days) FILTER (WHERE state = 'TX') AS TX
FROM j GROUP BY year
"""

WEEKDAY_DISCOUNT_SQL = """
WITH j AS (SELECT i.product_id, dayname(o.order_date) AS day_of_week, i.quantity,
                  (i.list_price - i.list_price * (1 - i.discount)) / i.list_price * 100 AS pct
           FROM shop_order_items i FULL JOIN shop_orders o ON o.order_id = i.order_id)
SELECT product_id, day_of_week, CAST(sum(pct * quantity) / sum(quantity) AS DOUBLE) AS average_discount
FROM j GROUP BY 1, 2
"""
