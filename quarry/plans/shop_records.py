"""Shop data as nested records, one per customer, for applications that read whole customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.shop import shipped_on
from quarry.sources.files import read_tables


def customer_order_history(customers: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """One row per customer with the list of their orders, each with the list of its lines.

    Orders come by date and id, lines by their number. Customers without orders and orders without lines
    have empty lists. Shipping dates that are no date are NULL. Lines are nested before orders meet
    customers, so each table moves once.
    """
    names = products.select("product_id", "product_name").dropDuplicates(["product_id"])
    line = F.struct("item_id", "product_id", "product_name", "quantity", "list_price", "discount")
    lines = items.join(names, "product_id", "left").groupBy("order_id").agg(F.array_sort(F.collect_list(line)).alias("items"))
    nested = orders.filter("customer_id IS NOT NULL").join(lines, "order_id", "left")
    by_date = F.struct("order_date", "order_id", shipped_on(orders).alias("shipped_date"), "items")
    per_customer = nested.groupBy("customer_id").agg(F.array_sort(F.collect_list(by_date)).alias("_orders"))
    joined = customers.select("customer_id").join(per_customer, "customer_id", "left")
    kinds = dict(nested.select(F.array("items").alias("a")).dtypes)["a"].removeprefix("array<").removesuffix(">")
    none = F.array().cast(kinds)
    order = lambda o: F.struct(o["order_id"].alias("order_id"), o["order_date"].alias("order_date"), o["shipped_date"].alias("shipped_date"),
                               F.coalesce(o["items"], none).alias("items"))
    listed = F.transform("_orders", order)
    return joined.select("customer_id", F.coalesce(listed, F.filter(F.array(order(F.col("_orders")[0])), lambda o: F.lit(False))).alias("orders"))


def run_customer_order_history(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_tables(spark, source_dir, "shop_customers", "shop_orders", "shop_order_items", "shop_products")
    return customer_order_history(*t.values())
