import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.plans import shop
from tests.oracle import assert_same_rows

SQL_CASES = [
    ("run_quarterly_best_sellers", "QUARTERLY_BEST_SELLERS_SQL"),
    ("run_unfulfilled_rate", "UNFULFILLED_RATE_SQL"),
    ("run_top_revenue_product", "TOP_REVENUE_PRODUCT_SQL"),
    ("run_most_active_customers", "MOST_ACTIVE_CUSTOMERS_SQL"),
    ("run_top_email_domain", "TOP_EMAIL_DOMAIN_SQL"),
    ("run_daily_order_stats", "DAILY_ORDER_STATS_SQL"),
    ("run_shipping_days_by_state", "SHIPPING_DAYS_BY_STATE_SQL"),
    ("run_weekday_discount", "WEEKDAY_DISCOUNT_SQL"),
]


@pytest.mark.parametrize("fn,sql", SQL_CASES)
def test_shop_matches_sql(spark, sf001, fn, sql):
    assert assert_same_rows(getattr(shop, fn)(spark, sf001), getattr(shop, sql), sf001) > 0


def test_clean_orders_matches_sql(spark, sf001):
    clean, quarantine = shop.clean_orders(spark.read.parquet(f"{sf001}/shop_orders.parquet"))
    assert_same_rows(clean, shop.BIKE_ORDERS_CLEAN_SQL, sf001)
    assert quarantine.count() == 0


def test_clean_orders_quarantines_bad_dates(spark):
    orders = spark.createDataFrame(
        [(1, 1, 4, dt.date(2018, 1, 1), dt.date(2018, 1, 3), "2018-01-02", 1, 1),
         (2, 1, 1, dt.date(2018, 1, 1), dt.date(2018, 1, 3), "NULL", 1, 1),
         (3, None, 4, dt.date(2018, 1, 1), dt.date(2018, 1, 3), "2018-02-30", 1, 1)],
        "order_id long, customer_id long, order_status int, order_date date, required_date date, "
        "shipped_date string, store_id int, staff_id int")
    clean, quarantine = shop.clean_orders(orders)
    got = {r.order_id: (r.shipped_date, r.days_to_ship) for r in clean.collect()}
    assert got == {1: (dt.date(2018, 1, 2), 1), 2: (None, None), 3: (None, None)}
    assert [r.order_id for r in quarantine.collect()] == [3]


def test_email_domain_rule(spark):
    df = spark.createDataFrame([("a@b.com",), ("a@b.org",), ("X@Y.COM",), (None,)], "email string")
    got = [r[0] for r in df.select(shop.email_domain("email")).collect()]
    assert got == ["b", "a@b.org", "X@Y.COM", None]


def test_top_revenue_keeps_off_catalogue_name_as_null(spark):
    items = spark.createDataFrame([(1, 5, 2, "10.00", "0.00"), (1, 6, 1, "9.00", "0.10"),
                                   (2, 5, 1, "8.00", "0.00")],
                                  "order_id long, product_id long, quantity int, list_price string, discount string")
    items = items.withColumn("list_price", F.col("list_price").cast("decimal(10,2)")) \
        .withColumn("discount", F.col("discount").cast("decimal(4,2)"))
    orders = spark.createDataFrame([(1, dt.date(2017, 5, 1)), (2, dt.date(2017, 6, 1))],
                                   "order_id long, order_date date")
    products = spark.createDataFrame([(5, "Bike", "10.00"), (6, "Helmet", "9.00")],
                                     "product_id long, product_name string, list_price string") \
        .withColumn("list_price", F.col("list_price").cast("decimal(10,2)"))
    got = sorted(shop.top_revenue_product(items, products, orders).collect(), key=lambda r: str(r.product_name))
    assert [(r.year, r.product_name) for r in got] == [("2017", "Bike"), ("2017", None)]


def test_customer_category_matrix_shape(spark, sf001):
    df = shop.run_customer_category_matrix(spark, sf001)
    rows = df.collect()
    cats = [c for c in df.columns if c not in ("customer_id", "newest")]
    assert "unknown" in cats
    items = spark.read.parquet(f"{sf001}/shop_order_items.parquet")
    total = items.agg(F.sum("quantity")).first()[0]
    assert sum(sum(r[c] for c in cats) for r in rows) == total
    assert len({r.customer_id for r in rows}) == len(rows)


def test_category_matrix_keeps_unsold_products_and_idle_customers(spark):
    customers = spark.createDataFrame([(1,), (2,)], "customer_id long")
    orders = spark.createDataFrame([(10, 1, dt.date(2017, 3, 1))], "order_id long, customer_id long, order_date date")
    items = spark.createDataFrame([(10, 5, 2, "10.00"), (10, 6, 1, "7.00")],
                                  "order_id long, product_id long, quantity int, list_price string") \
        .withColumn("list_price", F.col("list_price").cast("decimal(10,2)"))
    products = spark.createDataFrame([(5, "10.00", "Road", 2017), (7, "3.00", "Kids", 2016)],
                                     "product_id long, list_price string, category_name string, model_year int") \
        .withColumn("list_price", F.col("list_price").cast("decimal(10,2)"))
    got = {r.customer_id: r.asDict() for r in shop.customer_category_matrix(orders, items, products, customers).collect()}
    assert got[1] == {"customer_id": 1, "Kids": 0, "Road": 2, "unknown": 1, "newest": 2}
    assert got[2] == {"customer_id": 2, "Kids": 0, "Road": 0, "unknown": 0, "newest": 0}
    assert got[None] == {"customer_id": None, "Kids": 0, "Road": 0, "unknown": 0, "newest": 0}
