"""Views over all players together: which cards win, who keeps playing, what each arena plays.

The input is the snapshot table that ``quarry.plans.players`` describes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import record_list_field, safe_ratio
from quarry.operators.windows import neighbour_values, share_of_group
from quarry.plans.players import arena_name, day_chunk, snapshots
from quarry.sources.files import read_table

GROWTH = ["battleCount", "wins", "losses"]


def card_win_rates(raw: DataFrame) -> DataFrame:
    """Battles, wins and losses played with each card in the deck, over all players.

    What a player's counters gain until the next snapshot counts once for each distinct card
    of the deck held at the start. Unreadable decks have no cards.
    """
    decks = raw.select("player_tag", "date", *GROWTH,
                       F.array_distinct(F.array_compact(record_list_field("currentDeck", "name"))).alias("cards"))
    spans = neighbour_values(decks.distinct(), ["player_tag"], "date", GROWTH, day_chunk()).filter("NOT next_missing")
    played = spans.select("player_tag", F.explode("cards").alias("card"),
                          *[(F.col(f"next_{c}") - F.col(c)).alias(c) for c in GROWTH])
    per_player = played.groupBy("card", "player_tag").agg(*[F.sum(c).alias(c) for c in GROWTH])
    return (per_player.groupBy("card")
            .agg(F.count_if(F.col("battleCount") > 0).alias("players"), F.sum("battleCount").alias("battles"),
                 F.sum("wins").alias("wins"), F.sum("losses").alias("losses"))
            .filter("battles > 0").withColumn("win_rate", safe_ratio("wins", "battles")))


def player_retention(raw: DataFrame) -> DataFrame:
    """How many of the players first seen in a month are active in each later month.

    A player is active in the month of the first snapshot and wherever the battle count rose
    since the snapshot before. Months without active players are listed with 0.
    """
    month = F.trunc("date", "month")
    seen = neighbour_values(snapshots(raw, cols=["battleCount"]), ["player_tag"], "date", ["battleCount"],
                            day_chunk(), "previous", "prev_")
    active = (seen.filter(F.col("prev_missing") | (F.col("battleCount") > F.col("prev_battleCount")))
              .select("player_tag", month.alias("month")).distinct()
              .withColumn("first", F.min("month").over(Window.partitionBy("player_tag")))
              .groupBy("first", "month").agg(F.count(F.lit(1)).alias("active_players")))
    last = raw.agg(F.max(month)).scalar()
    cohorts = active.filter("month = first").select(
        "first", F.col("active_players").alias("players"),
        F.posexplode(F.sequence("first", last, F.expr("INTERVAL 1 MONTH"))).alias("months_since", "month"))
    count = F.coalesce("active_players", F.lit(0))
    return (cohorts.join(active, ["first", "month"], "left")
            .select(F.date_format("first", "yyyy-MM").alias("cohort"), "months_since", "players",
                    count.alias("active_players"), safe_ratio(count, "players").alias("retention")))


def rarity_mix_by_arena(raw: DataFrame, cards: DataFrame) -> DataFrame:
    """Share of each card rarity in the decks played in each arena.

    A card counts once for each distinct rarity that ``cards`` gives it; unknown cards drop out.
    """
    decks = raw.select("player_tag", "date", arena_name().alias("arena_name"),
                       record_list_field("currentDeck", "name").alias("cards")).distinct()
    played = (decks.select("arena_name", F.explode("cards").alias("deck_cards"))
              .groupBy("arena_name", "deck_cards").agg(F.count(F.lit(1)).alias("_n")))
    mix = (played.join(cards.select("deck_cards", "rarity").distinct(), "deck_cards")
           .groupBy("arena_name", "rarity").agg(F.sum("_n").alias("cards")))
    return share_of_group(mix, ["arena_name"], "cards")


def run_card_win_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return card_win_rates(read_table(spark, source_dir, "player_snapshots"))


def run_player_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return player_retention(read_table(spark, source_dir, "player_snapshots"))


# The same results stated as SQL (DuckDB dialect) over the view player_snapshots.
CARD_WIN_RATES_SQL = r"""
WITH s AS (SELECT DISTINCT ON (player_tag, date) player_tag, date, currentDeck, battleCount, wins, losses
           FROM player_snapshots),
g AS (SELECT player_tag, currentDeck, lead(battleCount) OVER w - battleCount AS b, lead(wins) OVER w - wins AS v,
             lead(losses) OVER w - losses AS l
      FROM s WINDOW w AS (PARTITION BY player_tag ORDER BY date)),
c AS (SELECT player_tag, b, v, l, unnest(list_distinct(list_concat(
        regexp_extract_all(currentDeck, '''name'': (?:''([^'']*)''|"([^"]*)")', 1),
        regexp_extract_all(currentDeck, '''name'': (?:''([^'']*)''|"([^"]*)")', 2)))) AS card
      FROM g WHERE b IS NOT NULL AND currentDeck LIKE '[%]')
SELECT card, count(DISTINCT player_tag) FILTER (WHERE b > 0) AS players, CAST(sum(b) AS BIGINT) AS battles,
       CAST(sum(v) AS BIGINT) AS wins, CAST(sum(l) AS BIGINT) AS losses, CAST(sum(v) AS DOUBLE) / sum(b) AS win_rate
FROM c WHERE card <> '' GROUP BY card HAVING sum(b) > 0
"""

PLAYER_RETENTION_SQL = """
WITH s AS (SELECT DISTINCT ON (player_tag, date) player_tag, date, battleCount FROM player_snapshots),
p AS (SELECT player_tag, date_trunc('month', date) AS m, battleCount > lag(battleCount) OVER w AS rose,
             min(date_trunc('month', date)) OVER (PARTITION BY player_tag) AS c
      FROM s WINDOW w AS (PARTITION BY player_tag ORDER BY date)),
k AS (SELECT c, count(DISTINCT player_tag) AS players FROM p GROUP BY c),
g AS (SELECT c, players, unnest(generate_series(c, (SELECT max(m) FROM p), INTERVAL 1 MONTH)) AS m FROM k),
a AS (SELECT c, m, count(DISTINCT player_tag) AS n FROM p WHERE coalesce(rose, true) GROUP BY c, m)
SELECT strftime(g.c, '%Y-%m') AS cohort, CAST(datediff('month', g.c, g.m) AS INTEGER) AS months_since, g.players,
       coalesce(a.n, 0) AS active_players, coalesce(a.n, 0) / g.players AS retention
FROM g LEFT JOIN a ON a.c = g.c AND a.m = g.m
"""
