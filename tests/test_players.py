import ast
import datetime as dt

import pandas as pd
import pytest

from quarry.plans import players
from tests.oracle import assert_same_rows

SQL_CASES = [
    ("run_battle_range", "BATTLE_RANGE_SQL"),
    ("run_win_rate_curves", "WIN_RATE_CURVES_SQL"),
    ("run_card_image_paths", "CARD_IMAGE_PATHS_SQL"),
    ("run_snapshot_counter_deltas", "SNAPSHOT_COUNTER_DELTAS_SQL"),
    ("run_trophy_progress", "TROPHY_PROGRESS_SQL"),
    ("run_snapshot_deck_cost", "SNAPSHOT_DECK_COST_SQL"),
    ("run_arena_deck_cost", "ARENA_DECK_COST_SQL"),
    ("run_arena_wins_losses", "ARENA_WINS_LOSSES_SQL"),
    ("run_card_frequency", "CARD_FREQUENCY_SQL"),
]


@pytest.mark.parametrize("fn,sql", SQL_CASES)
def test_players_match_sql(spark, sf001, fn, sql):
    assert assert_same_rows(getattr(players, fn)(spark, sf001), getattr(players, sql), sf001) > 0


def _literal(text):
    try:
        return ast.literal_eval(text) if text is not None else None
    except (ValueError, SyntaxError):
        return None


@pytest.fixture(scope="module")
def snaps(sf001):
    df = pd.read_parquet(f"{sf001}/player_snapshots.parquet")
    return df.drop_duplicates(["player_tag", "date"]).sort_values(["player_tag", "date"])


def _arena_name(text):
    rec = _literal(text)
    return rec.get("name") if isinstance(rec, dict) else None


def _deck_mean(text):
    deck = _literal(text)
    if not isinstance(deck, list):
        return None
    costs = [c["elixirCost"] for c in deck if isinstance(c, dict) and c.get("elixirCost") is not None]
    return sum(costs) / len(costs) if costs else None


def test_snapshot_deck_cost_matches_python_parse(spark, sf001, snaps):
    expected = {}
    for r in snaps.itertuples():
        m = _deck_mean(r.currentDeck)
        if m is not None:
            expected[(r.player_tag, r.date.to_pydatetime())] = (_arena_name(r.arena), round(m, 9))
    got = {(r.player_tag, r.date): (r.arena_name, round(r.average_deck_cost, 9))
           for r in players.run_snapshot_deck_cost(spark, sf001).collect()}
    assert got == expected


def test_card_frequency_matches_python(spark, sf001, snaps):
    cat = pd.read_parquet(f"{sf001}/card_catalog.parquet").drop_duplicates()
    counts = {}
    for r in snaps.itertuples():
        deck = _literal(r.currentDeck)
        if isinstance(deck, list):
            for c in deck:
                if isinstance(c, dict) and c.get("name") is not None:
                    counts[(r.player_tag, c["name"])] = counts.get((r.player_tag, c["name"]), 0) + 1
    expected = set()
    for (tag, card), n in counts.items():
        for e in cat[cat.deck_cards == card].itertuples():
            expected.add((tag, card, n, e.rarity, int(e.cost)))
    got = {tuple(r) for r in players.run_card_frequency(spark, sf001).collect()}
    assert got == expected


def _stays(rows):
    """Hand-written reading of the stay rules over one player's ordered rows."""
    ends = []
    for i, r in enumerate(rows):
        last = i == len(rows) - 1
        nxt = rows[i + 1] if not last else None
        if last or (r["arena"] is not None and nxt["arena"] is not None and nxt["arena"] != r["arena"]):
            src = r if last else nxt
            ends.append((r["date"], r["arena"], src["wins"], src["losses"], src["threeCrownWins"]))
    seen, kept = set(), []
    for e in ends:
        if e[1:] not in seen:
            seen.add(e[1:])
            kept.append(e)
    out, prev = [], (0, 0, 0)
    for k, e in enumerate(kept, start=1):
        d = (e[2] - prev[0], e[3] - prev[1], e[4] - prev[2])
        prev = e[2:]
        name = _arena_name(e[1])
        if name is not None:
            out.append((k, name, "wins", d[0], d[2]))
            out.append((k, name, "losses", d[1], d[2]))
    return out


def test_arena_wins_losses_worked_example(spark):
    rows = [("A", 1, 0), ("A", 2, 1), ("B", 3, 1), ("B", 3, 2), ("A", 3, 3), ("A", 5, 3)]
    data = [("#P", dt.datetime(2024, 1, 1 + i), "{'name': '%s'}" % a, w, l, 0)
            for i, (a, w, l) in enumerate(rows)]
    df = spark.createDataFrame(data, "player_tag string, date timestamp_ntz, arena string, "
                                     "wins long, losses long, threeCrownWins long")
    got = sorted((r.stay, r.arena_name, r.game_type, r.games_played)
                 for r in players.arena_wins_losses(df).collect())
    assert got == sorted([(1, "A", "wins", 3), (1, "A", "losses", 1), (2, "B", "wins", 0),
                          (2, "B", "losses", 2), (3, "A", "wins", 2), (3, "A", "losses", 0)])


def test_arena_wins_losses_matches_python(spark, sf001, snaps):
    expected = set()
    for tag, grp in snaps.groupby("player_tag"):
        recs = grp.to_dict("records")
        for s in _stays(recs):
            expected.add((tag,) + s)
    got = {(r.player_tag, r.stay, r.arena_name, r.game_type, r.games_played, r.three_crown_wins_played)
           for r in players.run_arena_wins_losses(spark, sf001).collect()}
    assert got == expected


def test_arena_deck_cost_means(spark, sf001, snaps):
    rows = players.run_arena_deck_cost(spark, sf001).collect()
    per_player = {}
    for r in rows:
        per_player.setdefault(r.player_tag, []).append(r)
    for tag, rs in per_player.items():
        mean = sum(r.avg_deck_cost for r in rs) / len(rs)
        assert all(r.overall_mean == pytest.approx(mean) for r in rs)
        ids = [r.arena_id for r in rs if r.arena_id is not None]
        assert ids == sorted(ids)
