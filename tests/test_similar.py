"""Searches for similar questions and nearby sales against brute force. Small inputs are made up for the tests."""

import itertools
import math
import os

import numpy as np
import pytest

from quarry.plans import comparable_sales, search_posts
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_comparables_match_sql(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    assert assert_same_rows(comparable_sales.run_comparable_sales(spark, folder), comparable_sales.COMPARABLE_SALES_SQL, folder) > 0


def test_comparables_in_empty_regions_and_across_the_date_line(spark):
    rng = np.random.default_rng(9)
    places = [(47 + 0.01 * a, -122 + 0.01 * b) for a, b in rng.normal(size=(150, 2))]
    places += [(10 * a, 179.999 * s) for a, s in zip(rng.normal(size=30), [1, -1] * 15, strict=True)] + [(89.9, 20.0 * k) for k in range(-8, 9)]
    places += [(0.0, 0.0), (-60.0, 100.0)] + [places[0]] * 12
    rows = [(k % 190, f"2014{1 + k % 9:02d}01T000000", float(k), *map(float, p)) for k, p in enumerate(places)]

    def metres(a, b):
        x, y = (np.array([math.cos(math.radians(p[3])) * math.cos(math.radians(p[4])), math.cos(math.radians(p[3])) * math.sin(math.radians(p[4])),
                          math.sin(math.radians(p[3]))]) for p in (a, b))
        return round(2 * 6371000 * math.asin(min(1, np.linalg.norm(x - y) / 2)))

    want = []
    for a in rows:
        near = sorted((metres(a, b), b[0], b[1]) for b in rows if b[1] < a[1] and b[0] != a[0])
        want += [(a[0], a[1], i, d, m) for m, i, d in near if m <= near[min(4, len(near) - 1)][0]]
    table = spark.createDataFrame([*rows, rows[3], (999, rows[0][1], None, 47.0, -122.0)], "id long, date string, price double, lat double, long double")
    got = [(r.id, r.date, r.comparable_id, r.comparable_date, r.distance_m) for r in comparable_sales.comparable_sales(table).collect()]
    assert sorted(got) == sorted(want)
    assert comparable_sales.comparable_sales(table.limit(0)).count() == 0


def test_crowded_places_get_small_cells(spark):
    """Of 3,000 sales within some 600 m, each is compared with the few nearest ones only."""
    rng = np.random.default_rng(2)
    rows = [(k, f"2014{1 + k % 12:02d}01T000000", float(k), 47 + float(a), -122 + float(b)) for k, (a, b) in enumerate(rng.random((3000, 2)) * 0.005)]
    table = spark.createDataFrame(rows, "id long, date string, price double, lat double, long double")
    width = 360 / 2 ** comparable_sales._first_level(table)
    assert 3000 * (width / 0.005) ** 2 < 4 * comparable_sales.SHARED
    want = {(a[0], b[0]) for a in rows[::301] for d in [sorted((math.hypot(a[3] - b[3], (a[4] - b[4]) * math.cos(math.radians(a[3]))), b[0], b) for b in rows if b[1] < a[1])]
            for _, _, b in d[:3]}
    got = {(r.id, r.comparable_id) for r in comparable_sales.comparable_sales(table).collect()}
    assert want and want <= got


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_search_matches_a_full_scan(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    assert assert_same_rows(search_posts.run_search_posts(spark, folder), search_posts.SEARCH_POSTS_SQL, folder) > 0


@pytest.mark.parametrize("rounds", [(1, 2, None), (None,)])
def test_common_words_change_no_ranking(spark, scratch, monkeypatch, rounds):
    """Looking up few terms first gives the same hits as looking up all."""
    monkeypatch.setattr(search_posts, "LOOKED_UP", rounds)
    rng = np.random.default_rng(4)
    chance = 1 / np.arange(1, 61)
    texts = [" ".join(f"w{x}" for x in rng.choice(60, rng.integers(1, 40), p=chance / chance.sum())) for _ in range(400)]
    table = spark.createDataFrame([*enumerate(texts), (900, None), (901, "")], "id long, text string")
    searches = [(1000 + k, " ".join(f"w{x}" for x in rng.choice(60, 5))) for k in range(60)] + [(3, texts[3]), (2000, "unknown"), (2001, None)]
    held = [t.split() for t in texts]
    mean, n = sum(map(len, held)) / 402, {w: sum(w in h for h in held) for w in {w for h in held for w in h}}
    want = {}
    for s, text in searches:
        scores = []
        for i, h in enumerate(held):
            shared = set((text or "").split()) & set(h)
            if shared and i != s:
                scores.append((-round(sum(math.log(1 + (402 - n[w] + 0.5) / (n[w] + 0.5)) * 2.2 * h.count(w) / (
                    h.count(w) + 0.3 + 0.9 * len(h) / mean) for w in shared), 6), i))
        want |= {(s, rank + 1): (i, -score) for rank, (score, i) in enumerate(sorted(scores)[:10])}
    path = f"{scratch}/search-{len(rounds)}"
    rows = search_posts.search(spark.createDataFrame(searches, "search_id long, text string"), search_posts.text_index(table, path), path).collect()
    got = {(r.search_id, r["rank"]): (r.id, r.score) for r in rows}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(v, abs=2e-6) for k, v in want.items())


def test_search_stores_no_row_per_search_and_text(spark, scratch):
    """All searches share a word with all texts, so rows for their pairs would be far more than both."""
    texts = spark.createDataFrame([(k, f"shared w{k % 97} v{k % 89}") for k in range(2000)], "id long, text string")
    searches = spark.createDataFrame([(k, f"shared w{k}") for k in range(90)], "search_id long, text string")
    path = f"{scratch}/search-stored"
    assert search_posts.search(searches, search_posts.text_index(texts, path), path).count() == 900
    assert sum(spark.read.parquet(f"{path}/{folder}").count() for folder in os.listdir(path)) < 2090


def test_parts_may_lack_the_words_or_hold_none(spark, scratch, monkeypatch):
    monkeypatch.setattr(search_posts, "PART", 1)
    monkeypatch.setattr(search_posts, "GROUP", 1)
    texts = spark.createDataFrame([(1, "a b"), (2, "c"), (3, ""), (4, None), (5, "b a"), (6, "c d e")], "id long, text string").repartition(6, "id")
    path = f"{scratch}/search-parts"
    searches = spark.createDataFrame([(5, "a"), (8, "b"), (9, "d x")], "search_id long, text string")
    rows = search_posts.search(searches, search_posts.text_index(texts, path), path).collect()
    assert sorted((r.search_id, r["rank"], r.id) for r in rows) == [(5, 1, 1), (8, 1, 1), (8, 2, 5), (9, 1, 6)]


def test_texts_with_one_id_count_as_one(spark, scratch):
    texts = spark.createDataFrame([(1, "a b"), (1, "a"), (2, "a a b"), (None, "a"), (3, "c")], "id long, text string")
    path = f"{scratch}/search-repeated"
    rows = search_posts.search(spark.createDataFrame([(9, "a")], "search_id long, text string"), search_posts.text_index(texts, path), path).collect()
    assert [r.id for r in rows] == [1, 2] and rows[0].score == rows[1].score


def test_search_finds_nothing_in_nothing(spark, scratch):
    none = spark.createDataFrame([], "Id long, Title string, Body string")
    assert search_posts.search_posts(none, spark.createDataFrame([(1, "a")], "search_id long, text string")).count() == 0
