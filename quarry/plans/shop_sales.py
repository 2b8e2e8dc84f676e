"""Bike-shop sales: revenue with subtotals, and products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import year_text
from quarry.sources.files import read_table


def revenue_summary(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Net revenue, units and orders per year, store and category, with subtotals and a grand total.

    ``level`` is category, store, year or total. Lines whose order or product is missing form
    NULL groups, so every level adds up to the total.
    """
    revenue = (F.col("list_price") - F.col("list_price") * F.col("discount")) * F.col("quantity")
    lines = (items.select("order_id", "product_id", "quantity", revenue.alias("revenue"))
             .join(orders.select("order_id", "store_id", year_text("order_date").alias("year")), "order_id", "left")
             .join(products.select("product_id", "category_name"), "product_id", "left"))
    per_order = (lines.groupBy("year", "store_id", "category_name", "order_id")
                 .agg(F.sum("quantity").alias("_units"), F.sum("revenue").alias("_revenue")))
    level = F.element_at(F.create_map(*[F.lit(x) for x in (0, "category", 1, "store", 3, "year", 7, "total")]),
                         F.grouping_id().cast("int"))
    return (per_order.rollup("year", "store_id", "category_name")
            .agg(level.alias("level"), F.count_distinct("order_id").alias("orders"), F.sum("_units").alias("units"),
                 F.sum("_revenue").cast("double").alias("revenue"))
            .select("level", "year", "store_id", "category_name", "orders", "units", "revenue"))


def products_bought_together(items: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of products found in a common order, with ``lift``: how many times more often than
    if customers chose them independently."""
    baskets = items.select("order_id", "product_id").distinct()
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("sold"))
    named = sold.join(products.select("product_id", "product_name"), "product_id", "left")
    side = lambda s: named.select(F.col("product_id").alias(f"product_{s}"), F.col("product_name").alias(f"name_{s}"),
                                  F.col("sold").alias(f"_sold_{s}"))
    pairs = (baskets.withColumnRenamed("product_id", "product_a")
             .join(baskets.withColumnRenamed("product_id", "product_b"), "order_id").filter("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    orders = items.agg(F.count_distinct("order_id")).scalar()
    return (pairs.join(side("a"), "product_a").join(side("b"), "product_b")
            .select("product_a", "product_b", "name_a", "name_b", "orders_together",
                    (F.col("orders_together") * orders / (F.col("_sold_a") * F.col("_sold_b"))).alias("lift")))


def run_revenue_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_summary(*[read_table(spark, source_dir, t) for t in ("shop_order_items", "shop_orders", "shop_products")])


def run_products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return products_bought_together(*[read_table(spark, source_dir, t) for t in ("shop_order_items", "shop_products")])


# The same results stated as SQL (DuckDB dialect) over the shop_* views.
REVENUE_SUMMARY_SQL = """
WITH l AS (SELECT strftime(o.order_date, '%Y') AS year, o.store_id, p.category_name, i.order_id, i.quantity,
                  (i.list_price - i.list_price * i.discount) * i.quantity AS revenue
           FROM shop_order_items i LEFT JOIN shop_orders o ON o.order_id = i.order_id
           LEFT JOIN shop_products p ON p.product_id = i.product_id)
SELECT CASE grouping(year, store_id, category_name) WHEN 0 THEN 'category' WHEN 1 THEN 'store' WHEN 3 THEN 'year'
            ELSE 'total' END AS level, year, store_id, category_name, count(DISTINCT order_id) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(revenue) AS DOUBLE) AS revenue
FROM l GROUP BY ROLLUP (year, store_id, category_name)
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM shop_order_items),
s AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id),
t AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together
      FROM b x JOIN b y ON y.order_id = x.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, p.product_name AS name_a, q.product_name AS name_b, orders_together,
       orders_together * CAST((SELECT count(DISTINCT order_id) FROM b) AS DOUBLE) / (sa.n * sb.n) AS lift
FROM t JOIN s sa ON sa.product_id = product_a JOIN s sb ON sb.product_id = product_b
LEFT JOIN shop_products p ON p.product_id = product_a LEFT JOIN shop_products q ON q.product_id = product_b
"""
