"""Reports over whole tables: compared with SQL, and small cases with odd rows."""

import datetime as dt

import numpy as np
import pytest

from quarry.__main__ import main
from quarry.plans import housing, player_groups


def test_price_regression_matches_least_squares(spark, sf001):
    got = {r.term: r.value for r in housing.run_house_price_regression(spark, sf001).collect()}
    pdf = spark.read.parquet(f"{sf001}/house_sales.parquet").toPandas().dropna(subset=["price"])
    pdf["age"] = pdf.date.str[:4].astype(int) - pdf.yr_built
    names = ["sqft_living", "bathrooms", "floors", "grade", "condition", "age"]
    x, y = np.column_stack([np.ones(len(pdf)), pdf[names].to_numpy(float)]), pdf.price.to_numpy()
    fit = np.linalg.lstsq(x, y, rcond=None)[0]
    error = y - x @ fit
    expected = dict(zip(["intercept", *names], fit)) | {
        "r_squared": 1 - (error @ error) / ((y - y.mean()) ** 2).sum(), "rmse": np.sqrt((error ** 2).mean()), "rows": len(y)}
    assert got == pytest.approx(expected, rel=1e-7)


def test_rarity_mix_counts_each_distinct_rarity_once(spark):
    # Made-up decks; the second row is a stored copy of the first.
    deck = "[{'name': 'A'}, {'name': \"B's\"}, {'name': 'unknown'}]"
    raw = spark.createDataFrame([("p", 1, "{'name': \"X's\"}", deck)] * 2 + [("p", 2, None, deck), ("p", 3, None, "[{'na")],
                                "player_tag string, date int, arena string, currentDeck string")
    cards = spark.createDataFrame([("A", "rare"), ("A", "rare"), ("B's", "rare"), ("B's", "epic")], "deck_cards string, rarity string")
    got = {(r.arena_name, r.rarity): (r.cards, round(r.percent, 3)) for r in player_groups.rarity_mix_by_arena(raw, cards).collect()}
    assert got == {(a, k): v for a in ("X's", None) for k, v in {"rare": (2, 66.667), "epic": (1, 33.333)}.items()}


def test_command_line_passes_parameters(spark, sf001, scratch, monkeypatch):
    monkeypatch.setattr("quarry.__main__.build_session", lambda name: spark)
    main(["trophy_progress", sf001, f"{scratch}/range", "--set", "lo=100", "--set", "hi=500"])
    counts = [r.battle_count for r in spark.read.parquet(f"{scratch}/range").filter("kind = 'point'").collect()]
    assert all(100 <= n <= 500 for n in counts)
