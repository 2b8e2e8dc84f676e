"""Hand-made cases for the operators and column functions, including odd rows."""

import datetime as dt
import os
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry import functions as qf
from quarry.operators import metrics, reshape, stats, windows
from quarry.operators.graph import connected_components
from quarry.operators.ordered import exact_quantiles
from quarry.plans import shop
from quarry.sources import csv_scan, inline_lookup


def test_csv_scan_reads_doubled_quotes_crlf_and_null_text(spark, scratch):
    path = os.path.join(scratch, f"{uuid.uuid4().hex}.csv")
    with open(path, "wb") as fh:
        fh.write(b'id,name,shipped\r\n1,"Trek ""Pro"" 9",2018-01-02\r\n2,plain,NULL\r\n')
    df = csv_scan(spark, path, schema="id int, name string, shipped string", null_value="NULL")
    rows = df.orderBy("id").collect()
    assert [(r.id, r.name, r.shipped) for r in rows] == [(1, 'Trek "Pro" 9', "2018-01-02"), (2, "plain", None)]


def test_inline_lookup_types(spark):
    df = inline_lookup(spark, "Ember Hound\tRare\t4\nMud Wisp\tCommon\t2\n",
                       "deck_cards string, rarity string, cost int")
    assert df.dtypes == [("deck_cards", "string"), ("rarity", "string"), ("cost", "int")]
    assert df.count() == 2


def test_record_text_functions(spark):
    df = spark.createDataFrame(
        [("{'id': 3, 'name': \"Smith's Yard\"}", "[{'name': 'A', 'elixirCost': 3}, {'name': 'B'}, {'name': 'C', 'elixirCost': 5}]"),
         ("{}", "[]"), (None, "[{'name': 'A', 'eli"), ("junk", "None")],
        "arena string, deck string")
    rows = df.select(qf.record_field("arena", "name").alias("n"),
                     qf.record_list_mean("deck", "elixirCost").alias("m"),
                     qf.record_list_field("deck", "name").alias("cards")).collect()
    assert [r.n for r in rows] == ["Smith's Yard", None, None, None]
    assert [r.m for r in rows] == [4.0, None, None, None]
    assert rows[0].cards == ["A", "B", "C"] and rows[1].cards == [] and rows[2].cards is None


def test_labels_bins_and_recode(spark):
    df = spark.createDataFrame([(5,), (6,), (12,), (18,), (24,), (None,)], "h int")
    got = df.select(qf.cut("h", [0, 6, 12, 18, 24], ["Night", "Morning", "Day", "Evening"]).alias("c"),
                    qf.recode("h", {5: "five"}).alias("r"),
                    qf.floor_to("h", 10).alias("f")).collect()
    assert [r.c for r in got] == ["Night", "Morning", "Day", "Evening", None, None]
    assert [r.r for r in got] == ["five", None, None, None, None, None]
    assert [r.f for r in got] == [0, 0, 10, 10, 20, None]


def test_dates_and_numbers(spark):
    df = spark.createDataFrame([("2018-01-07", "20140513T000000"), ("NULL", "1999")], "d string, t string")
    got = df.select(qf.parse_date("d").alias("d"), qf.substring_number("t", 1, 4).alias("y"),
                    qf.weekday_name(qf.parse_date("d")).alias("w"),
                    qf.quarter_of(qf.parse_date("d"), labelled=True).alias("q"),
                    qf.regex_capture("t", r"^(\d{4})\d{4}T").alias("c")).collect()
    assert got[0].d == dt.date(2018, 1, 7) and got[0].w == "Sunday" and got[0].q == "Q1"
    assert got[1].d is None and got[1].y == 1999 and got[1].c is None and got[0].c == "2014"


def test_safe_ratio_zero(spark):
    df = spark.createDataFrame([(0, 0), (3, 4)], "w long, b long")
    assert [r[0] for r in df.select(qf.safe_ratio("w", "b")).collect()] == [None, 0.75]


def test_top_per_group_keeps_ties_and_null_groups(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), ("a", 3), (None, 2), (None, 1)], "g string, v int")
    got = sorted(windows.top_per_group(df, ["g"], "v").collect(), key=str)
    assert sorted((r.g, r.v) for r in got if r.g) == [("a", 3), ("a", 3)]
    assert [(r.g, r.v) for r in got if r.g is None] == [(None, 2)]


def test_neighbour_values_match_lead_across_chunks(spark):
    rows = [("p", dt.datetime(2024, 1, 1 + i // 3, i % 3), i) for i in range(12)]
    df = spark.createDataFrame(rows, "k string, date timestamp_ntz, v int")
    out = windows.neighbour_values(df, ["k"], "date", ["v"], F.to_date("date"), "next", "n_")
    got = [(r.v, r.n_v, r.n_missing) for r in out.orderBy("date").collect()]
    assert got == [(i, i + 1 if i < 11 else None, i == 11) for i in range(12)]
    prev = windows.neighbour_values(df, ["k"], "date", ["v"], F.to_date("date"), "previous", "p_")
    assert [r.p_v for r in prev.orderBy("date").collect()] == [None] + list(range(11))


def test_quantiles_and_group_of_one(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 10.0), ("b", 7.0), ("b", None)],
                               "g string, x double")
    q = {r.g: r for r in exact_quantiles(df, "x", [0.25, 0.5, 0.75], ["g"]).collect()}
    assert (q["a"].q25, q["a"].q50, q["a"].q75) == (1.75, 2.5, 4.75)
    assert q["b"].q50 == 7.0 and q["b"].n == 1
    sd = {r.g: r.sd for r in stats.group_median_sd(df, ["g"], "x").collect()}
    assert sd["b"] is None


def test_correlation_and_trend_with_constant_column(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, None)], "x double, y double")
    corr = {(r.col_a, r.col_b): r.corr for r in stats.correlation_matrix(df, ["x", "y"]).collect()}
    assert corr[("x", "y")] is None and corr[("x", "x")] is None and corr[("y", "y")] == 1.0
    line = stats.linear_trend(df, "x", "y").first()
    assert line.slope is None and line.intercept is None and line.n == 2


def test_histogram_two_bins_and_constant(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "x double")
    bins = stats.histogram(df, "x").orderBy("bin").collect()
    assert sum(r["count"] for r in bins) == 3 and bins[-1]["hi"] == 10.0
    const = stats.histogram(spark.createDataFrame([(2.0,), (2.0,)], "x double"), "x").collect()
    assert [(r.bin, r["count"]) for r in const] == [(1, 2)]


def test_null_profile_counts_nan(spark):
    df = spark.createDataFrame([(1.0, ""), (float("nan"), None)], "x double, s string")
    got = {r.column: (r.non_null, r.nulls) for r in stats.null_profile(df).collect()}
    assert got == {"x": (1, 1), "s": (1, 1)}


def test_pivot_fill_and_null_level(spark):
    df = spark.createDataFrame([(1, "a", 2), (1, None, 3), (2, "b", 1)], "id int, cat string, q int")
    wide = reshape.pivot_wide(df, ["id"], "cat", F.sum("q"), levels=["a", "b", None], fill=0, null_name="unknown")
    got = {r.id: (r.a, r.b, r.unknown) for r in wide.collect()}
    assert got == {1: (2, 0, 3), 2: (0, 1, 0)}


def test_compare_tables_multiset_and_lenient(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k int, v string")
    b = spark.createDataFrame([(1, None), (3, "y")], "k int, v string")
    assert sorted(map(tuple, reshape.compare_tables(a, b).collect())) == [(1, None, 2, 1), (2, "x", 1, 0), (3, "y", 0, 1)]
    assert reshape.compare_tables(a, a).count() == 0
    c = spark.createDataFrame([("1", None), ("1", None), ("2", "x")], "K string, V string")
    assert reshape.compare_tables(a, c, lenient=True).count() == 0
    with pytest.raises(ValueError):
        reshape.compare_tables(a, c)


def test_auc_hand_case(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "label int, score double")
    assert metrics.roc_auc(df).first().auc == pytest.approx(0.875)
    never = spark.createDataFrame([(0, 0), (1, 0)], "label int, prediction int")
    report = {r.label: r for r in metrics.classification_report(never).collect()}
    assert report["1"].precision == 0.0 and report["0"].recall == 1.0


def test_chunked_row_number_matches_row_number(spark):
    rows = [("p", dt.datetime(2024, 1, 1 + i // 4, i % 4), i) for i in range(13)] + [
        ("q", dt.datetime(2024, 2, 1), 0)]
    df = spark.createDataFrame(rows, "k string, date timestamp_ntz, v int")
    got = windows.chunked_row_number(df, ["k"], "date", F.to_date("date"), "rn")
    assert sorted((r.k, r.v, r.rn) for r in got.collect()) == sorted(
        [("p", i, i + 1) for i in range(13)] + [("q", 0, 1)])


def test_density_with_bins_is_close_to_exact(spark):
    df = spark.range(2000).select((F.col("id") % 997 * 1.37).alias("x"))
    exact = {r.point: r.density for r in stats.kernel_density(df, "x").collect()}
    binned = {r.point: r.density for r in stats.kernel_density(df, "x", bin_width=0.5).collect()}
    assert max(abs(exact[p] - binned[p]) for p in exact) < 0.02 * max(exact.values())


def test_standard_scale_uses_population_deviation_of_train_rows(spark):
    from quarry.operators import classify
    df = spark.createDataFrame([(1, 1.0, "train"), (2, 3.0, "train"), (3, 5.0, "test")],
                               "k int, x double, split string")
    got = {r.k: r.scaled for r in classify.standard_scale(df, "x").collect()}
    assert got == {1: -1.0, 2: 1.0, 3: 3.0}
    const = spark.createDataFrame([(1, 2.0, "train"), (2, 4.0, "test")], "k int, x double, split string")
    assert {r.k: r.scaled for r in classify.standard_scale(const, "x").collect()} == {1: 0.0, 2: 2.0}


def test_long_shuffled_chain_is_one_component(spark):
    ids = np.random.default_rng(4).permutation(1500).tolist()
    edges = spark.createDataFrame(list(zip(ids[:-1], ids[1:])), "a long, b long")
    got = connected_components(edges, "a", "b").agg(F.count("*"), F.max("component")).first()
    assert tuple(got) == (1500, 0)


def test_roc_thresholds_descend_after_the_origin(spark):
    rows = [(k % 2, k / 50) for k in range(50)]
    got = [r.threshold for r in metrics.roc_curve(spark.createDataFrame(rows, "label int, score double")).collect()]
    assert got == [None, *sorted((s for _, s in rows), reverse=True)]


def test_roc_rates_need_both_classes(spark):
    for label in (0, 1):
        rows = metrics.roc_curve(spark.createDataFrame([(label, 0.2), (label, 0.7)], "label int, score double")).collect()
        assert [tuple(r) for r in rows] == [(None, 0.0, 0.0), (0.7, None, None), (0.2, None, None)]


def test_weekday_discount_is_exact_to_the_last_digits(spark):
    items = spark.createDataFrame([(1, 1, 1, "10.00", "0.10"), (1, 1, 2, "10.00", "0.15")],
                                  "order_id long, product_id long, quantity int, list_price string, discount string")
    items = items.withColumn("list_price", F.col("list_price").cast("decimal(10,2)")).withColumn(
        "discount", F.col("discount").cast("decimal(4,2)"))
    orders = spark.createDataFrame([(1, "2018-01-01")], "order_id long, day string").select(
        "order_id", F.to_date("day").alias("order_date"))
    assert abs(shop.weekday_discount(items, orders).first().average_discount - 40 / 3) < 1e-12
