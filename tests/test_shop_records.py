"""Nested customer records: nothing is lost or repeated, and odd rows have their defined place."""

import datetime as dt

import pytest

from quarry.plans import shop_records


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_every_order_and_line_appears_once(spark, data_root, tables):
    read = lambda name: [r.asDict() for r in spark.read.parquet(f"{data_root}/{tables}/{name}.parquet").collect()]
    names = {p["product_id"]: p["product_name"] for p in read("shop_products")}
    lines, orders = {}, {}
    for i in read("shop_order_items"):
        lines.setdefault(i["order_id"], []).append((i["item_id"], i["product_id"], names.get(i["product_id"]), i["quantity"], i["list_price"], i["discount"]))
    for o in read("shop_orders"):
        try:
            shipped = dt.date.fromisoformat(o["shipped_date"])
        except ValueError:
            shipped = None
        orders.setdefault(o["customer_id"], []).append((o["order_date"], o["order_id"], shipped, sorted(lines.get(o["order_id"], []), key=lambda x: x[0])))
    want = {c["customer_id"]: [(i, d, s, x) for d, i, s, x in sorted(orders.get(c["customer_id"], []), key=lambda x: x[:2])] for c in read("shop_customers")}
    rows = shop_records.run_customer_order_history(spark, f"{data_root}/{tables}").collect()
    got = {r.customer_id: [(o.order_id, o.order_date, o.shipped_date, [tuple(i) for i in o["items"]]) for o in r.orders] for r in rows}
    assert len(rows) == len(want) and got == want and any(not o for o in got.values())
