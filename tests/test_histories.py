"""Analyses over time and between users: compared with SQL and with brute force. Small inputs are made up for the tests."""

import collections
import datetime as dt
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.plans import forum_activity, forum_network, player_history


def _posts(spark, rows):
    start = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(i, kind, parent, owner, start + dt.timedelta(hours=h)) for i, kind, parent, owner, h in rows],
                                 "Id long, PostTypeId int, ParentId long, OwnerUserId long, CreationDate timestamp_ntz")


def test_open_share_with_ties_and_waiting_questions(spark):
    # Questions 1 to 5 at hour 0: answered after 2, 2 and 5 hours, two still waiting; 6 is asked at hour 7 and waits 3 hours.
    posts = _posts(spark, [(k, 1, None, k, 0) for k in range(1, 6)] + [(6, 1, None, 6, 7)]
                   + [(11, 2, 1, 9, 2.5), (12, 2, 2, 9, 2), (13, 2, 2, 9, 4), (14, 2, 3, 9, 5), (15, 5, None, 9, 10)])
    rows = [tuple(r) for r in forum_activity.time_to_answer_curve(posts).orderBy("hour").collect()]
    assert rows == [(2, 6, 2, pytest.approx(4 / 6)), (5, 3, 1, pytest.approx(4 / 6 * 2 / 3))]
    last = forum_activity.time_to_answer_curve(posts.filter("Id IN (1, 11)")).collect()
    assert [tuple(r) for r in last] == [(2, 1, 1, 0.0)]
    assert forum_activity.time_to_answer_curve(posts.limit(0)).count() == 0


def test_influence_matches_a_dense_solution(spark):
    rng = np.random.default_rng(2)
    questions = [(k, 1, None, int(rng.integers(12)) if k % 9 else None, 0) for k in range(60)]
    answers = [(100 + k, 2, int(rng.integers(70)), int(rng.integers(8, 30)) if k % 7 else None, 1) for k in range(150)]
    owner = {q[0]: q[3] for q in questions}
    links = [(owner[a[2]], a[3]) for a in answers if owner.get(a[2]) is not None and a[3] is not None and owner[a[2]] != a[3]]
    users = sorted(set(itertools.chain(*links)))
    step = np.zeros((len(users), len(users)))
    for asker, answerer in links:
        step[users.index(answerer), users.index(asker)] += 1
    sums = step.sum(axis=0)
    step = np.where(sums > 0, step / np.maximum(sums, 1), 1 / len(users))
    want = np.linalg.solve(np.eye(len(users)) - 0.85 * step, np.full(len(users), 0.15 / len(users)))
    rows = forum_network.answer_influence(_posts(spark, questions + answers)).collect()
    assert {r.user_id: r.score for r in rows} == pytest.approx(dict(zip(users, want, strict=True)), rel=1e-4)
    assert {r.user_id: r.answers for r in rows} == {u: sum(b == u for _, b in links) for u in users}
    assert sum(r.score for r in rows) == pytest.approx(1)
    assert forum_network.answer_influence(_posts(spark, questions)).count() == 0


def test_commenters_are_counted_from_stored_days(spark, sf001, scratch):
    comments = spark.read.parquet(f"{sf001}/forum_comments.parquet")
    path, cut = f"{scratch}/commenter-days", dt.datetime(2020, 1, 1)
    for part in (comments.filter(F.col("CreationDate") < cut), comments.filter(F.col("CreationDate") >= cut)):
        days = forum_activity.store_commenter_days(part, path)
    got = {(r.period, r.start): (r.comments, r.users) for r in forum_activity.active_commenters(days).collect()}
    want = {}
    for period in ("day", "week", "month"):
        start = F.date_trunc(period, "CreationDate").cast("date")
        for r in comments.groupBy(start.alias("start")).agg(F.count("*").alias("n"), F.count_distinct("UserId").alias("users")).collect():
            want[period, r.start] = (r.n, r.users)
    assert got.keys() == want.keys() and all(got[k][0] == n and abs(got[k][1] - users) <= 0.05 * users for k, (n, users) in want.items())


def test_days_without_named_commenters(spark, scratch):
    comments = spark.createDataFrame([(dt.datetime(2024, 1, 1, 5), None)], "CreationDate timestamp_ntz, UserId long")
    rows = forum_activity.active_commenters(forum_activity.store_commenter_days(comments, f"{scratch}/nameless-days")).collect()
    assert sorted(tuple(r) for r in rows) == [(p, dt.date(2024, 1, 1), 1, 0.0) for p in ("day", "month", "week")]


def test_frequent_decks_match_enumeration(spark):
    rng = np.random.default_rng(6)
    cards = ["Archer", "D'Arc", "élan", "Zap", "bolt", "Bear"]
    rows = [(f"#{k % 40}", "[" + ", ".join('{"name": "%s"}' % c for c in rng.permutation(cards)[:rng.integers(1, 6)]) + "]") for k in range(120)]
    rows += [("#1", None), ("#1", "[]"), ("#1", "None"), ("#1", "[{'name': 'Zap'}, {'na"), *rows[:30]]
    decks = {(p, frozenset(c for c in cards if f'"{c}"' in (d or ""))) for p, d in rows}
    decks = [d for _, d in decks if d]
    counts = collections.Counter(s for d in decks for n in range(2, len(d) + 1) for s in itertools.combinations(sorted(d), n))
    table = spark.createDataFrame(rows, "player_tag string, currentDeck string")
    for share in (0.001, 0.1):
        got = {tuple(r.cards): (r.size, r.decks, r.share) for r in player_history.frequent_decks(table, share).collect()}
        assert got == {s: (len(s), n, n / len(decks)) for s, n in counts.items() if n >= max(2, share * len(decks))}
    assert player_history.frequent_decks(table.filter("currentDeck IS NULL")).count() == 0
