"""Streaming and incremental jobs of the forum and player subjects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from quarry.operators.windows import neighbour_values
from quarry.plans.forum import VOTES_SCHEMA, SPAM_VOTE, spam_posts_by_vote
from quarry.session import job_dir
from quarry.sources.files import read_table
from quarry.sources.merge import merge_by_key, touched_partitions
from quarry.streaming.ingest import append_new_rows, run_stream, stored_rows

SNAPSHOT_SCHEMA = StructType([
    StructField("player_tag", StringType()), StructField("name", StringType()),
    StructField("date", TimestampNTZType()), StructField("arena", StringType()),
    StructField("currentDeck", StringType()), StructField("battleCount", LongType()),
    StructField("wins", LongType()), StructField("losses", LongType()),
    StructField("threeCrownWins", LongType()), StructField("trophies", LongType()),
    StructField("bestTrophies", LongType()), StructField("expLevel", IntegerType()),
    StructField("fetched_at", TimestampNTZType())])
IDS_PER_PARTITION = 1_000_000
FILES_PER_BATCH = 200
GROUP_PARTITIONS = 64


def spam_posts_stream(spark: SparkSession, votes_source: str, posts: DataFrame, users: DataFrame,
                      table: str, checkpoint: str, **stream_options) -> DataFrame:
    """Keep the spam-vote listing current while votes arrive as a stream.

    Posts and users are static. Each distinct spam vote Id is stored once with its
    post and author; votes whose post or author is missing are left out. Returns the
    stored table.
    """
    def sink(batch: DataFrame, _batch_id: int) -> None:
        rows = spam_posts_by_vote(batch, posts, users)
        append_new_rows(rows, table, ["vote_id"], "_bucket",
                        F.floor(F.col("vote_id") / IDS_PER_PARTITION).cast("int"))

    run_stream(spark, votes_source, VOTES_SCHEMA, sink, checkpoint,
               prepare=lambda s: s.filter(F.col("VoteTypeId") == SPAM_VOTE), **stream_options)
    return stored_rows(spark, table, spam_posts_by_vote(spark.createDataFrame([], VOTES_SCHEMA), posts, users))


def snapshot_stream_ingest(spark: SparkSession, source: str, table: str, checkpoint: str,
                           **stream_options) -> DataFrame:
    """Store each (player_tag, date) snapshot once, however late or often it arrives.

    The table is partitioned by snapshot day, so a batch checks only the days it holds.
    """
    def sink(batch: DataFrame, _batch_id: int) -> None:
        append_new_rows(batch, table, ["player_tag", "date"], "_day", F.to_date("date"))

    run_stream(spark, source, SNAPSHOT_SCHEMA, sink, checkpoint, **stream_options)
    return stored_rows(spark, table, spark.createDataFrame([], SNAPSHOT_SCHEMA))


def _append_and_reread(rows: DataFrame, path: str, keys: list[str], group: str) -> DataFrame:
    """Store new rows once, then return all stored rows of the groups that ``rows`` touches.

    Stored rows are dealt to partitions by group, so only the touched partitions are read.
    """
    part = F.pmod(F.xxhash64(group), F.lit(GROUP_PARTITIONS)).cast("int")
    append_new_rows(rows, path, keys, "_bucket", part)
    stored = touched_partitions(rows.sparkSession, path, rows.withColumn("_bucket", part), "_bucket")
    return (rows.limit(0) if stored is None else stored.select(*rows.columns)).join(rows.select(group).distinct(), group, "left_semi")


def spam_windows(votes: DataFrame, min_votes: int = 3, days: int = 7) -> DataFrame:
    """Posts with ``min_votes`` spam votes or more within ``days`` consecutive days, a row per such window."""
    per_day = votes.groupBy("post_id", "day").agg(F.count(F.lit(1)).alias("_n"))
    starts = F.sequence(F.date_sub("day", days - 1), F.col("day"))
    return (per_day.select("post_id", F.explode(starts).alias("window_start"), "_n").groupBy("post_id", "window_start")
            .agg(F.sum("_n").alias("spam_votes")).filter(F.col("spam_votes") >= min_votes)
            .select("post_id", "window_start", F.date_add("window_start", days - 1).alias("window_end"), "spam_votes"))


def spam_bursts_stream(spark: SparkSession, votes_source: str, table: str, checkpoint: str, min_votes: int = 3,
                       **stream_options) -> DataFrame:
    """Flag posts that draw many spam votes within a week, while votes arrive in any order.

    Each vote is stored once under ``<table>/votes``. A batch recounts only the posts it brings votes for
    and merges their windows into ``<table>/windows``, so late votes count in full and a batch that runs
    again changes nothing. Returns the stored windows.
    """
    votes, windows = f"{table}/votes", f"{table}/windows"

    def sink(batch: DataFrame, _batch_id: int) -> None:
        rows = batch.select(F.col("Id").alias("id"), F.col("PostId").alias("post_id"), F.to_date("CreationDate").alias("day"))
        merge_by_key(spark, spam_windows(_append_and_reread(rows, votes, ["id"], "post_id"), min_votes), windows, ["post_id", "window_start"])

    run_stream(spark, votes_source, VOTES_SCHEMA, sink, checkpoint, prepare=lambda s: s.filter(F.col("VoteTypeId") == SPAM_VOTE), **stream_options)
    return stored_rows(spark, windows, spam_windows(spark.createDataFrame([], "post_id long, day date")))


def win_streaks(snapshots: DataFrame) -> DataFrame:
    """Each player's latest snapshot and the won intervals since one that was not.

    Neighbouring snapshots are compared per player and day, and each player's last lost interval is an
    aggregate, so a player with very many snapshots is spread over tasks.
    """
    steps = neighbour_values(snapshots, ["player_tag"], "date", ["wins", "losses"], F.to_date("date"), "previous", "prev_")
    won, lost = F.col("wins") - F.col("prev_wins"), F.col("losses") - F.col("prev_losses")
    steps = steps.select("player_tag", "date", F.when(~F.col("prev_missing") & ((won != 0) | (lost != 0)), won > lost).alias("won"), won.alias("gain"))
    last = steps.groupBy("player_tag").agg(F.max("date").alias("as_of"), F.max(F.when(~F.col("won"), F.col("date"))).alias("_ended"))
    current = F.col("won") & (F.col("_ended").isNull() | (F.col("date") > F.col("_ended")))
    return (steps.join(last, "player_tag").groupBy("player_tag")
            .agg(F.max("as_of").alias("as_of"), F.count_if(current).alias("streak"), F.coalesce(F.sum(F.when(current, F.col("gain"))), F.lit(0)).alias("streak_wins")))


def win_streak_stream(spark: SparkSession, source: str, table: str, checkpoint: str, **stream_options) -> DataFrame:
    """Keep each player's current winning streak up to date while snapshots arrive in any order.

    Each snapshot is stored once under ``<table>/snapshots``. A batch recounts only the players it brings
    and merges their rows into ``<table>/streaks``. Late snapshots count as if they had come in time, and
    a batch that runs again changes nothing. Returns the stored streaks.
    """
    stored, streaks = f"{table}/snapshots", f"{table}/streaks"

    def sink(batch: DataFrame, _batch_id: int) -> None:
        rows = batch.select("player_tag", "date", "wins", "losses")
        merge_by_key(spark, win_streaks(_append_and_reread(rows, stored, ["player_tag", "date"], "player_tag")), streaks, ["player_tag"])

    run_stream(spark, source, SNAPSHOT_SCHEMA, sink, checkpoint, **stream_options)
    return stored_rows(spark, streaks, win_streaks(spark.createDataFrame([], "player_tag string, date timestamp_ntz, wins long, losses long")))


def votes_upsert(spark: SparkSession, batch: DataFrame, table: str) -> DataFrame:
    """Merge a delivery of votes into the stored table keyed by vote id."""
    rows = batch.select(F.col("Id").alias("id"), F.col("PostId").alias("post_id"),
                        F.col("VoteTypeId").alias("vote_type_id"), F.col("UserId").alias("user_id"),
                        F.col("CreationDate").alias("creation_date"),
                        F.col("BountyAmount").alias("bounty_amount"))
    return merge_by_key(spark, rows, table, ["id"], part=F.floor(F.col("id") / IDS_PER_PARTITION))


def latest_snapshot_upsert(spark: SparkSession, batch: DataFrame, table: str) -> DataFrame:
    """Merge snapshots into a table of each player's latest one; older rows never win."""
    rows = batch.select("player_tag", "name", "date", "arena", "battleCount", "wins", "losses", "trophies")
    return merge_by_key(spark, rows, table, ["player_tag"], order=["date"])


def _source(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def run_spam_posts_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    run = job_dir(spark, "spam-posts-stream", _source(source_dir, "forum_votes"))
    return spam_posts_stream(spark, _source(source_dir, "forum_votes"),
                             read_table(spark, source_dir, "forum_posts"),
                             read_table(spark, source_dir, "forum_users"),
                             f"{run}/table", f"{run}/checkpoint", max_files_per_trigger=FILES_PER_BATCH)


def run_snapshot_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    run = job_dir(spark, "snapshot-stream", _source(source_dir, "player_snapshots"))
    return snapshot_stream_ingest(spark, _source(source_dir, "player_snapshots"), f"{run}/table",
                                  f"{run}/checkpoint", max_files_per_trigger=FILES_PER_BATCH)


def run_spam_bursts_stream(spark: SparkSession, source_dir: str, min_votes: int = 3) -> DataFrame:
    run = job_dir(spark, f"spam-bursts-{min_votes}", _source(source_dir, "forum_votes"))
    return spam_bursts_stream(spark, _source(source_dir, "forum_votes"), f"{run}/table", f"{run}/checkpoint", min_votes,
                              max_files_per_trigger=FILES_PER_BATCH)


def run_win_streak_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    run = job_dir(spark, "win-streaks", _source(source_dir, "player_snapshots"))
    return win_streak_stream(spark, _source(source_dir, "player_snapshots"), f"{run}/table", f"{run}/checkpoint",
                             max_files_per_trigger=FILES_PER_BATCH)


def run_forum_votes_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    run = job_dir(spark, "votes-upsert", _source(source_dir, "forum_votes"))
    return votes_upsert(spark, read_table(spark, source_dir, "forum_votes"), f"{run}/table")


def run_player_latest_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    run = job_dir(spark, "latest-snapshot", _source(source_dir, "player_snapshots"))
    return latest_snapshot_upsert(spark, read_table(spark, source_dir, "player_snapshots"), f"{run}/table")


# The same final results stated as SQL (DuckDB dialect), over views named like the tables.
FORUM_VOTES_UPSERT_SQL = """
SELECT DISTINCT Id AS id, PostId AS post_id, VoteTypeId AS vote_type_id, UserId AS user_id,
       CreationDate AS creation_date, BountyAmount AS bounty_amount
FROM forum_votes
"""

SPAM_POSTS_STREAM_SQL = """
WITH v AS (SELECT DISTINCT Id, PostId FROM forum_votes WHERE VoteTypeId = 12)
SELECT v.Id AS vote_id, p.Id AS post_id, p.PostTypeId AS post_type_id, p.Score AS score,
       p.OwnerUserId AS owner_user_id, u.DisplayName AS display_name, u.Reputation AS reputation
FROM v JOIN forum_posts p ON p.Id = v.PostId JOIN forum_users u ON u.Id = p.OwnerUserId
"""

SNAPSHOT_STREAM_INGEST_SQL = """
SELECT DISTINCT ON (player_tag, date) * FROM player_snapshots
"""

PLAYER_LATEST_UPSERT_SQL = """
SELECT player_tag, name, date, arena, battleCount, wins, losses, trophies
FROM (SELECT DISTINCT ON (player_tag) * FROM player_snapshots ORDER BY player_tag, date DESC)
"""

SPAM_BURSTS_STREAM_SQL = """
WITH v AS (SELECT DISTINCT Id, PostId, CAST(CreationDate AS DATE) AS day FROM forum_votes WHERE VoteTypeId = 12),
s AS (SELECT DISTINCT PostId, CAST(day - CAST(k AS INTEGER) AS DATE) AS first FROM v, range(7) r(k))
SELECT s.PostId AS post_id, first AS window_start, CAST(first + 6 AS DATE) AS window_end, count(*) AS spam_votes
FROM s JOIN v ON v.PostId = s.PostId AND v.day BETWEEN s.first AND s.first + 6 GROUP BY s.PostId, first HAVING count(*) >= 3
"""

WIN_STREAK_STREAM_SQL = """
WITH s AS (SELECT DISTINCT player_tag, date, wins, losses FROM player_snapshots),
d AS (SELECT *, wins - lag(wins) OVER w AS won, losses - lag(losses) OVER w AS lost FROM s WINDOW w AS (PARTITION BY player_tag ORDER BY date)),
e AS (SELECT *, max(CASE WHEN won <= lost AND (won <> 0 OR lost <> 0) THEN date END) OVER (PARTITION BY player_tag) AS ended FROM d)
SELECT player_tag, max(date) AS as_of, count(*) FILTER (won > lost AND (ended IS NULL OR date > ended)) AS streak,
       CAST(coalesce(sum(won) FILTER (won > lost AND (ended IS NULL OR date > ended)), 0) AS BIGINT) AS streak_wins
FROM e GROUP BY player_tag
"""
