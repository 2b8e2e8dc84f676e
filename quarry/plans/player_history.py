"""Players over time and the decks they settle on: month-end states and card sets played together."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import record_list_field
from quarry.sources.files import read_table

MONTH = "INTERVAL 1 MONTH"


def trophies_as_of(raw: DataFrame) -> DataFrame:
    """Each player's trophies and battle count at every month end, from the first snapshot on.

    A month without snapshots repeats the state before it. Snapshots are reduced to the last one per
    player and month first, so months, not snapshots, are put in order, also for the busiest player.
    """
    month = F.trunc("date", "month")
    last = raw.agg(F.max(month)).scalar()
    states = (raw.groupBy("player_tag", month.alias("from"))
              .agg(F.max(F.struct("date", "trophies", "battleCount")).alias("state")))
    following = F.lead("from").over(Window.partitionBy("player_tag").orderBy("from"))
    until = F.coalesce((following - F.expr(MONTH)).cast("date"), last)
    return (states.withColumn("until", until)
            .select("player_tag", F.explode(F.sequence("from", "until", F.expr(MONTH))).alias("month"), "state")
            .select("player_tag", F.date_format("month", "yyyy-MM").alias("month"), F.col("state.date").alias("as_of"),
                    F.col("state.trophies").alias("trophies"), F.col("state.battleCount").alias("battle_count")))


def frequent_decks(raw: DataFrame, min_share: float = 0.001, min_decks: int = 2) -> DataFrame:
    """Card sets of two or more that many decks contain, with how many do.

    A deck is a player's set of card names, counted once however long it is kept. Sets are grown from
    frequent ones, each over its own projection of the decks, so no list of all possible sets is made.
    """
    names = F.array_sort(F.array_distinct(F.array_compact(record_list_field("currentDeck", "name"))))
    decks = raw.select("player_tag", names.alias("cards")).filter(F.size("cards") > 0).distinct()
    total = decks.count()
    if not total:
        return decks.select("cards", F.size("cards").alias("size"), F.lit(0).cast("bigint").alias("decks"), F.lit(0.0).alias("share"))
    least = max(min_decks, math.ceil(min_share * total - 1e-9))
    # Half a deck below the mark: the share is turned back into a number of decks by rounding up.
    model = FPGrowth(itemsCol="cards", minSupport=min(1.0, (least - 0.5) / total)).fit(decks.select("cards"))
    return (model.freqItemsets.filter(F.size("items") > 1)
            .select(F.array_sort("items").alias("cards"), F.size("items").alias("size"), F.col("freq").alias("decks"),
                    (F.col("freq") / F.lit(float(total))).alias("share")))


def run_trophies_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return trophies_as_of(read_table(spark, source_dir, "player_snapshots"))


def run_frequent_decks(spark: SparkSession, source_dir: str) -> DataFrame:
    return frequent_decks(read_table(spark, source_dir, "player_snapshots"))


# The same result stated as SQL (DuckDB dialect), by looking up the state for every player and month.
TROPHIES_AS_OF_SQL = """
WITH s AS (SELECT DISTINCT player_tag, date, trophies, battleCount FROM player_snapshots),
f AS (SELECT player_tag, date_trunc('month', min(date)) AS first FROM s GROUP BY player_tag),
m AS (SELECT player_tag, unnest(generate_series(first, (SELECT date_trunc('month', max(date)) FROM s), INTERVAL 1 MONTH)) AS month FROM f)
SELECT m.player_tag, strftime(month, '%Y-%m') AS month, max(date) AS as_of, arg_max(trophies, date) AS trophies,
       arg_max(battleCount, date) AS battle_count
FROM m JOIN s ON s.player_tag = m.player_tag AND s.date < m.month + INTERVAL 1 MONTH GROUP BY m.player_tag, month
"""
