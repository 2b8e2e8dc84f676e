"""Hard negatives against brute force. All vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import hard_negatives as mining


def _expected(rows, is_anchor, positives=5, negatives=10):
    found = set()
    for a, (label, vector) in rows.items():
        if not is_anchor(a):
            continue
        scores = sorted((-int(vector @ v), i, other) for i, (other, v) in rows.items() if i != a)
        for p, positive, _ in [s for s in scores if s[2] == label][:positives]:
            fits = [s for s in scores if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:negatives]
            found |= {(a, positive, n + 1, i, -p, -s) for n, (s, i, _) in enumerate(fits)}
    return found


@pytest.mark.parametrize("clustered", [False, True])
def test_negatives_match_brute_force(spark, monkeypatch, clustered):
    monkeypatch.setattr(mining, "GROUP", 40)
    monkeypatch.setattr(mining, "SCORED_AT_ONCE", 16)
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(6, 12)) * 3
    data = [(k, int(k % 6 if clustered else rng.integers(4)), (centres[k % 6] if clustered else 0) + rng.normal(size=12)) for k in range(1500)]
    data += [(k, 1, data[0][2]) for k in range(1500, 1530)] + [(1530, 2, np.zeros(12)), (1540, 9, np.ones(12)), (1550, 2, -data[0][2])]
    rows = [(k, label, [float(x) for x in v], 0.5) for k, label, v in data]
    odd = [(2000, None, [1.0] * 12, 0.5), (2010, 1, None, 0.5), (2020, 1, [None] * 12, 0.5), (2030, 1, [float("nan")] + [0.0] * 11, 0.5),
           (2040, 1, [], 0.5), (None, 1, [1.0] * 12, 0.5), rows[10], rows[11]]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>, id double").repartition(4)
    got = [tuple(r) for r in mining.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    want = _expected({k: (label, np.floor(256 * v)) for k, label, v in data}, lambda k: k % 10 == 0)
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 1000


def test_bounds_hold_for_every_row():
    rng = np.random.default_rng(1)
    anchors, rows = np.floor(40 * rng.normal(size=(50, 5))), np.floor(40 * rng.normal(size=(60, 5)) + 60)
    rows[0], rows[1] = anchors[0], 0
    directions = mining.spread_directions(rows)
    angles, norms = mining.angles_to(rows, directions), np.sqrt((rows ** 2).sum(axis=1))
    least, most = mining.score_bounds(mining.angles_to(anchors, directions), np.sqrt((anchors ** 2).sum(axis=1)),
                                      angles.min(axis=0), angles.max(axis=0), norms.min(), norms.max())
    scores = anchors @ rows.T
    assert (least <= scores.min(axis=1)).all() and (scores.max(axis=1) <= most).all()


def test_nothing_to_mine(spark):
    table = spark.createDataFrame([(0, 1, [1.0, 0.0]), (1, 1, [1.0, 1.0]), (2, None, [1.0, 1.0])], "vec_id long, label int, embedding array<float>")
    for rows in (table, table.limit(0), table.filter("vec_id = 0")):
        assert mining.hard_negatives(rows, F.lit(True)).count() == 0
