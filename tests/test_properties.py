"""Properties that hold whatever the data: sums, partitions of the input, and independence
from the number of shuffle partitions."""

import pytest
from pyspark.sql import functions as F

from quarry.plans import forum, housing, players, shop


def _rows(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()),
                  key=str)


@pytest.mark.parametrize("module,fn", [
    (housing, "run_house_price_ranks"), (housing, "run_describe_columns"),
    (players, "run_arena_wins_losses"), (players, "run_snapshot_counter_deltas"),
    (shop, "run_daily_order_stats"), (forum, "run_spam_posts"),
])
def test_results_do_not_depend_on_partitioning(spark, sf001, module, fn):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = _rows(getattr(module, fn)(spark, sf001))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = _rows(getattr(module, fn)(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_counter_deltas_sum_to_last_counters(spark, sf001):
    deltas = players.run_snapshot_counter_deltas(spark, sf001)
    sums = deltas.groupBy("player_tag").agg(F.sum("battles").alias("b"), F.sum("wins").alias("w"))
    raw = spark.read.parquet(f"{sf001}/player_snapshots.parquet")
    last = raw.groupBy("player_tag").agg(F.max("battleCount").alias("b"), F.max("wins").alias("w"))
    assert sums.exceptAll(last).count() == 0 and last.exceptAll(sums).count() == 0
    assert deltas.filter((F.col("battles") < 0) | (F.col("wins") < 0)).count() == 0


def test_shares_sum_to_100(spark, sf001):
    for df, key, col in ((housing.run_quality_mix_by_floors(spark, sf001), "floors", "percentage"),
                         (housing.run_grade_mix_by_decade(spark, sf001), "decade", "percent")):
        totals = [r.t for r in df.groupBy(key).agg(F.sum(col).alias("t")).collect()]
        assert totals and all(abs(t - 100.0) < 1e-9 for t in totals)


def test_histogram_counts_sum_to_non_null_prices(spark, sf001):
    hist = housing.run_price_histogram(spark, sf001)
    prices = spark.read.parquet(f"{sf001}/house_sales.parquet").filter(F.col("price").isNotNull()).count()
    assert hist.agg(F.sum("count")).first()[0] == prices


def test_arena_stays_are_numbered_from_one(spark, sf001):
    stays = players.run_arena_wins_losses(spark, sf001).filter(F.col("game_type") == "wins")
    per = stays.groupBy("player_tag").agg(F.max("stay").alias("mx"), F.countDistinct("stay").alias("n"),
                                          F.min("stay").alias("mn"))
    assert per.filter(F.col("mn") < 1).count() == 0
