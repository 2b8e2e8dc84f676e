"""Player-progress views over periodic snapshots of game profiles.

A snapshot is one (``player_tag``, ``date``) row; stored copies of it are identical
and count once. ``arena`` is record text such as ``{'id': 54000004, 'name': "Tinker's Den"}``
and ``currentDeck`` is text of a list of card records with ``name`` and ``elixirCost``.
``battleCount``, ``wins``, ``losses`` and ``threeCrownWins`` are cumulative per player.

Per-player ordered steps run through ``neighbour_values`` with one chunk per player
and day, so a player holding a large share of all snapshots does not land in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import (list_mean, record, record_field, record_list_field, safe_ratio,
                              slug_path)
from quarry.operators.joins import join_band
from quarry.operators.windows import chunked_row_number, neighbour_values
from quarry.sources.catalog import save_table, stored_row_counts
from quarry.sources.files import read_table

# Trophy milestones shown beside a player's trophy curve.
TROPHY_MARKS = [300, 600, 1000, 1300, 1600, 2000, 2300, 2600, 3000, 3400, 3800, 4200, 4600,
                5000, 5500, 6000, 6500]
COUNTERS = ["wins", "losses", "threeCrownWins"]


def day_chunk() -> F.Column:
    return F.to_date("date")


def _in_range(raw: DataFrame, lo: int | None, hi: int | None) -> DataFrame:
    df = raw
    if lo is not None:
        df = df.filter(F.col("battleCount") >= lo)
    if hi is not None:
        df = df.filter(F.col("battleCount") <= hi)
    return df


def snapshots(raw: DataFrame, lo: int | None = None, hi: int | None = None,
              cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct (player_tag, date) snapshots, optionally with battleCount in [lo, hi].

    Stored copies of a snapshot are identical, so the needed columns are selected and
    made distinct: a hash aggregate on those columns, cheaper than picking a first row.
    """
    df = _in_range(raw, lo, hi)
    if cols is None:
        return df.dropDuplicates(["player_tag", "date"])
    wanted = ["player_tag", "date"] + [c for c in cols if c not in ("player_tag", "date")]
    return df.select(*wanted).distinct()


def arena_name(c: str = "arena") -> F.Column:
    return record_field(c, "name")


def battle_range(raw: DataFrame) -> DataFrame:
    """Each player's smallest and largest battle count."""
    return raw.groupBy("player_tag").agg(F.min("battleCount").alias("min_battles"),
                                         F.max("battleCount").alias("max_battles"))


def snapshot_deck_cost(raw: DataFrame, lo=None, hi=None) -> DataFrame:
    """Arena name and mean card cost per snapshot; snapshots without a cost are dropped."""
    # Each text is parsed once: the arena into (name, id), the deck into its costs. The
    # parsed columns, not the deck text, are then de-duplicated.
    parsed = _in_range(raw, lo, hi).select(
        "player_tag", F.col("name").alias("player_name"), "date",
        record("arena", {"name": "string", "id": "bigint"}).alias("_arena"),
        F.array_compact(record_list_field("currentDeck", "elixirCost", "double")).alias("_costs"))
    # Snapshots without a mean are dropped by exploding a one-element array that is
    # emptied when the mean is NULL. A filter here would be pushed below the parse and
    # make it run again.
    kept = F.explode(F.filter(F.array(list_mean("_costs")), lambda v: v.isNotNull()))
    return parsed.select("player_tag", "player_name", "date", F.col("_arena.name").alias("arena_name"),
                         F.col("_arena.id").alias("arena_id"), kept.alias("average_deck_cost")).distinct()


def arena_deck_cost(raw: DataFrame, lo=None, hi=None) -> DataFrame:
    """Mean deck cost per player and arena in arena order, with the plain mean of those means."""
    per = (snapshot_deck_cost(raw, lo, hi).groupBy("player_tag", "arena_name")
           .agg(F.max("arena_id").alias("arena_id"), F.avg("average_deck_cost").alias("avg_deck_cost")))
    out = per.withColumn("overall_mean", F.avg("avg_deck_cost").over(Window.partitionBy("player_tag")))
    return (out.select("player_tag", F.when(F.col("arena_name").isNotNull(), F.col("arena_id"))
                       .alias("arena_id"), "arena_name", "avg_deck_cost", "overall_mean")
            .orderBy("player_tag", F.col("arena_id").asc_nulls_last(), "arena_name"))


def card_frequency(raw: DataFrame, cards: DataFrame, lo=None, hi=None) -> DataFrame:
    """Appearances of each catalogued card in each player's decks, with rarity and cost."""
    decks = _in_range(raw, lo, hi).select(
        "player_tag", "date", record_list_field("currentDeck", "name").alias("cards")).distinct()
    names = decks.select("player_tag", F.explode("cards").alias("card"))
    counts = names.groupBy("player_tag", "card").agg(F.count(F.lit(1)).alias("count"))
    catalog = cards.select(F.col("deck_cards").alias("card"), "rarity", "cost").distinct()
    return counts.join(catalog, "card").select("player_tag", "card", "count", "rarity", "cost")


def arena_wins_losses(raw: DataFrame, lo=None, hi=None) -> DataFrame:
    """Wins and losses earned during each stay in an arena, from cumulative counters.

    A stay ends at a player's last snapshot or where the next snapshot's arena text
    differs (a NULL text counts as no change). Its closing counters come from that
    next snapshot -- the battle that caused the move counts for the arena left --
    or from its own row when it is the last. Stays equal in arena text and closing
    counters keep only the earliest; deltas are taken between kept stays, starting
    from 0, and stays without an arena name are dropped last.
    """
    s = snapshots(raw, lo, hi, ["arena", *COUNTERS])
    nxt = neighbour_values(s, ["player_tag"], "date", ["arena", *COUNTERS], day_chunk(), "next", "next_")
    changes = F.coalesce(F.col("next_arena") != F.col("arena"), F.lit(False))
    ends = nxt.filter(F.col("next_missing") | changes).select(
        "player_tag", "date", "arena",
        *[F.coalesce(F.col(f"next_{c}"), F.col(c)).alias(f"close_{c}") for c in COUNTERS])
    kept = (ends.groupBy("player_tag", "arena", *[f"close_{c}" for c in COUNTERS])
            .agg(F.min("date").alias("date")))
    prev = neighbour_values(kept, ["player_tag"], "date", [f"close_{c}" for c in COUNTERS],
                            day_chunk(), "previous", "prev_")
    numbered = chunked_row_number(prev, ["player_tag"], "date", day_chunk(), "stay")
    stays = numbered.select(
        "player_tag", "stay", arena_name().alias("arena_name"),
        *[(F.col(f"close_{c}") - F.coalesce(F.col(f"prev_close_{c}"), F.lit(0))).alias(c)
          for c in COUNTERS])
    long = stays.filter(F.col("arena_name").isNotNull()).unpivot(
        ["player_tag", "stay", "arena_name", "threeCrownWins"], ["wins", "losses"],
        "game_type", "games_played")
    return long.select("player_tag", F.col("stay").cast("int"), "arena_name", "game_type",
                       F.col("games_played").cast("bigint"),
                       F.col("threeCrownWins").cast("bigint").alias("three_crown_wins_played"))


def trophy_progress(raw: DataFrame, lo=None, hi=None, marks: Sequence[int] = TROPHY_MARKS,
                    pad: int = 500) -> DataFrame:
    """Trophies by battle count per snapshot, plus the milestones near each player's range."""
    s = snapshots(raw, lo, hi, ["battleCount", "trophies"])
    points = s.select("player_tag", F.lit("point").alias("kind"),
                      F.col("battleCount").alias("battle_count"), "trophies")
    spark = raw.sparkSession
    mark_df = spark.createDataFrame([(int(m),) for m in marks], "trophies bigint")
    near = join_band(s, ["player_tag"], "trophies", mark_df, "trophies", pad=pad)
    milestones = near.select("player_tag", F.lit("milestone").alias("kind"),
                             F.lit(None).cast("bigint").alias("battle_count"), "trophies")
    return points.unionByName(milestones)


def win_rate_curves(raw: DataFrame) -> DataFrame:
    """Win rate (wins / battles) at each snapshot for all players; NULL with no battles."""
    return snapshots(raw, cols=["battleCount", "wins"]).select(
        "player_tag", F.col("battleCount").alias("battle_count"),
                                 safe_ratio("wins", "battleCount").alias("win_rate"))


def card_image_paths(cards: DataFrame) -> DataFrame:
    """The relative picture path of each catalogue card: ``cards\\<name with _ for spaces>.png``."""
    return cards.select(F.col("deck_cards").alias("card")).distinct().select(
        "card", slug_path("card", "cards\\", ".png").alias("image"))


def snapshot_counter_deltas(raw: DataFrame) -> DataFrame:
    """Per snapshot, counter increments since the player's previous snapshot (first from 0)."""
    s = snapshots(raw, cols=["battleCount", *COUNTERS, "trophies"])
    cols = ["battleCount", *COUNTERS, "trophies"]
    prev = neighbour_values(s, ["player_tag"], "date", cols, day_chunk(), "previous", "prev_")
    d = lambda c: F.col(c) - F.coalesce(F.col(f"prev_{c}"), F.lit(0))
    return prev.select("player_tag", "date", d("battleCount").alias("battles"), d("wins").alias("wins"),
                       d("losses").alias("losses"), d("threeCrownWins").alias("three_crown_wins"),
                       (F.col("trophies") - F.col("prev_trophies")).alias("trophy_change"))


def player_views(raw: DataFrame, cards: DataFrame) -> dict[str, DataFrame]:
    return {
        "battle_range": battle_range(raw),
        "snapshot_deck_cost": snapshot_deck_cost(raw).drop("arena_id"),
        "arena_deck_cost": arena_deck_cost(raw),
        "card_frequency": card_frequency(raw, cards),
        "arena_wins_losses": arena_wins_losses(raw),
        "trophy_progress": trophy_progress(raw),
        "win_rate_curves": win_rate_curves(raw),
    }


def player_dashboard_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recompute every player view for all players and store each as a table named after it."""
    raw, cards = _inputs(spark, source_dir)
    stored = {name: save_table(df, name) for name, df in player_views(raw, cards).items()}
    return stored_row_counts(spark, stored, "view")


def _inputs(spark, source_dir):
    return read_table(spark, source_dir, "player_snapshots"), read_table(spark, source_dir, "card_catalog")


def run_battle_range(spark, source_dir):
    return battle_range(_inputs(spark, source_dir)[0])


def run_snapshot_deck_cost(spark, source_dir, lo=None, hi=None):
    return snapshot_deck_cost(_inputs(spark, source_dir)[0], lo, hi).drop("arena_id")


def run_arena_deck_cost(spark, source_dir, lo=None, hi=None):
    return arena_deck_cost(_inputs(spark, source_dir)[0], lo, hi)


def run_card_frequency(spark, source_dir, lo=None, hi=None):
    raw, cards = _inputs(spark, source_dir)
    return card_frequency(raw, cards, lo, hi)


def run_arena_wins_losses(spark, source_dir, lo=None, hi=None):
    return arena_wins_losses(_inputs(spark, source_dir)[0], lo, hi)


def run_trophy_progress(spark, source_dir, lo=None, hi=None):
    return trophy_progress(_inputs(spark, source_dir)[0], lo, hi)


def run_win_rate_curves(spark, source_dir):
    return win_rate_curves(_inputs(spark, source_dir)[0])


def run_card_image_paths(spark, source_dir):
    return card_image_paths(_inputs(spark, source_dir)[1])


def run_snapshot_counter_deltas(spark, source_dir):
    return snapshot_counter_deltas(_inputs(spark, source_dir)[0])


# The same results stated as SQL (DuckDB dialect) over the views player_snapshots and card_catalog.
BATTLE_RANGE_SQL = """
SELECT player_tag, min(battleCount) AS min_battles, max(battleCount) AS max_battles
FROM player_snapshots GROUP BY player_tag
"""

WIN_RATE_CURVES_SQL = """
SELECT player_tag, battle_count, win_rate FROM (
  SELECT DISTINCT ON (player_tag, date) player_tag, date, battleCount AS battle_count,
         CASE WHEN battleCount <> 0 THEN CAST(wins AS DOUBLE) / battleCount END AS win_rate
  FROM player_snapshots)
"""

CARD_IMAGE_PATHS_SQL = """
SELECT DISTINCT deck_cards AS card, 'cards\\' || replace(deck_cards, ' ', '_') || '.png' AS image
FROM card_catalog
"""

SNAPSHOT_COUNTER_DELTAS_SQL = """
WITH s AS (SELECT DISTINCT ON (player_tag, date) * FROM player_snapshots)
SELECT player_tag, date,
  battleCount - coalesce(lag(battleCount) OVER w, 0) AS battles,
  wins - coalesce(lag(wins) OVER w, 0) AS wins,
  losses - coalesce(lag(losses) OVER w, 0) AS losses,
  threeCrownWins - coalesce(lag(threeCrownWins) OVER w, 0) AS three_crown_wins,
  trophies - lag(trophies) OVER w AS trophy_change
FROM s WINDOW w AS (PARTITION BY player_tag ORDER BY date)
"""

TROPHY_PROGRESS_SQL = """
WITH s AS (SELECT DISTINCT ON (player_tag, date) * FROM player_snapshots),
b AS (SELECT player_tag, min(trophies) AS lo, max(trophies) AS hi FROM s GROUP BY player_tag),
m AS (SELECT CAST(unnest([300, 600, 1000, 1300, 1600, 2000, 2300, 2600, 3000, 3400, 3800, 4200,
                          4600, 5000, 5500, 6000, 6500]) AS BIGINT) AS mark)
SELECT player_tag, 'point' AS kind, battleCount AS battle_count, trophies FROM s
UNION ALL
SELECT b.player_tag, 'milestone', CAST(NULL AS BIGINT), m.mark FROM b JOIN m
  ON m.mark BETWEEN b.lo - 500 AND b.hi + 500
"""

_PARSED_SNAPSHOTS = r"""
WITH s AS (SELECT DISTINCT ON (player_tag, date) * FROM player_snapshots),
p AS (SELECT player_tag, name AS player_name, date,
             coalesce(nullif(regexp_extract(arena, '''name'': ''([^'']*)''', 1), ''),
                      nullif(regexp_extract(arena, '''name'': "([^"]*)"', 1), '')) AS arena_name,
             CAST(nullif(regexp_extract(arena, '''id'': (\d+)', 1), '') AS BIGINT) AS arena_id,
             CASE WHEN currentDeck LIKE '[%]' THEN
               list_avg(CAST(regexp_extract_all(currentDeck, '''elixirCost'': (\d+)', 1) AS DOUBLE[]))
             END AS average_deck_cost
      FROM s)
"""

SNAPSHOT_DECK_COST_SQL = _PARSED_SNAPSHOTS + """
SELECT player_tag, player_name, date, arena_name, average_deck_cost FROM p
WHERE average_deck_cost IS NOT NULL
"""

ARENA_DECK_COST_SQL = _PARSED_SNAPSHOTS + """
, a AS (SELECT player_tag, arena_name, max(arena_id) AS arena_id, avg(average_deck_cost) AS avg_deck_cost
        FROM p WHERE average_deck_cost IS NOT NULL GROUP BY player_tag, arena_name)
SELECT player_tag, CASE WHEN arena_name IS NOT NULL THEN arena_id END AS arena_id, arena_name, avg_deck_cost,
       avg(avg_deck_cost) OVER (PARTITION BY player_tag) AS overall_mean
FROM a ORDER BY player_tag, arena_id NULLS LAST, arena_name
"""

ARENA_WINS_LOSSES_SQL = r"""
WITH s AS (SELECT DISTINCT ON (player_tag, date) player_tag, date, arena, wins, losses, threeCrownWins
           FROM player_snapshots),
w AS (SELECT *, lead(arena) OVER o AS next_arena, lead(wins) OVER o AS next_wins,
             lead(losses) OVER o AS next_losses, lead(threeCrownWins) OVER o AS next_three,
             lead(1) OVER o AS more
      FROM s WINDOW o AS (PARTITION BY player_tag ORDER BY date)),
e AS (SELECT player_tag, date, arena, coalesce(next_wins, wins) AS cw, coalesce(next_losses, losses) AS cl,
             coalesce(next_three, threeCrownWins) AS ct
      FROM w WHERE more IS NULL OR coalesce(next_arena <> arena, false)),
k AS (SELECT player_tag, arena, cw, cl, ct, min(date) AS date FROM e GROUP BY player_tag, arena, cw, cl, ct),
d AS (SELECT player_tag, arena, CAST(row_number() OVER o AS INTEGER) AS stay,
             cw - coalesce(lag(cw) OVER o, 0) AS dw, cl - coalesce(lag(cl) OVER o, 0) AS dl,
             ct - coalesce(lag(ct) OVER o, 0) AS dt
      FROM k WINDOW o AS (PARTITION BY player_tag ORDER BY date)),
n AS (SELECT *, coalesce(nullif(regexp_extract(arena, '''name'': ''([^'']*)''', 1), ''),
                         nullif(regexp_extract(arena, '''name'': "([^"]*)"', 1), '')) AS arena_name FROM d)
SELECT player_tag, stay, arena_name, 'wins' AS game_type, dw AS games_played, dt AS three_crown_wins_played
FROM n WHERE arena_name IS NOT NULL
UNION ALL
SELECT player_tag, stay, arena_name, 'losses', dl, dt FROM n WHERE arena_name IS NOT NULL
"""

CARD_FREQUENCY_SQL = r"""
WITH s AS (SELECT DISTINCT ON (player_tag, date) player_tag, currentDeck FROM player_snapshots),
n AS (SELECT player_tag, unnest(list_concat(
        regexp_extract_all(currentDeck, '''name'': (?:''([^'']*)''|"([^"]*)")', 1),
        regexp_extract_all(currentDeck, '''name'': (?:''([^'']*)''|"([^"]*)")', 2))) AS card
      FROM s WHERE currentDeck LIKE '[%]'),
c AS (SELECT player_tag, card, count(*) AS n FROM n WHERE card <> '' GROUP BY player_tag, card),
k AS (SELECT DISTINCT deck_cards, rarity, cost FROM card_catalog)
SELECT c.player_tag, c.card, CAST(c.n AS BIGINT) AS count, k.rarity, k.cost
FROM c JOIN k ON k.deck_cards = c.card
"""
