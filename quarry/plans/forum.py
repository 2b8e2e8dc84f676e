"""Q&A forum analyses over users, posts, votes and post links.

Tables use the forum dump's column names (``Id``, ``PostTypeId``, ``OwnerUserId``,
...). Post types: 1 question, 2 answer. Vote type 12 is spam; link type 3 marks a
duplicate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from quarry.functions import format_date
from quarry.operators.graph import connected_components
from quarry.operators.stats import null_profile
from quarry.sources.catalog import ingest_checked, save_table, stored_row_counts
from quarry.sources.files import load_csv, read_table

SPAM_VOTE = 12
DUPLICATE_LINK = 3
QUESTION, ANSWER = 1, 2


def monthly_signups(users: DataFrame) -> DataFrame:
    """Accounts created and their mean reputation per creation year and month."""
    return (users.groupBy(format_date("CreationDate", "year").alias("year"),
                          format_date("CreationDate", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("total_accounts_count"),
                 F.avg(F.col("Reputation").cast("double")).alias("average_reputation")))


def top_commented_answerers(posts: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users whose answers drew the most comments; ties go to the smaller id.

    Comments are summed per owner before the join, so the join sees one row per user.
    """
    totals = (posts.filter((F.col("PostTypeId") == ANSWER) & F.col("OwnerUserId").isNotNull())
              .groupBy("OwnerUserId").agg(F.sum("CommentCount").alias("total_comment_count")))
    joined = totals.join(users, totals["OwnerUserId"] == users["Id"])
    return (joined.orderBy(F.col("total_comment_count").desc(), F.col("Id").asc()).limit(k)
            .select(F.col("DisplayName").alias("display_name"), F.col("Location").alias("location"),
                    F.col("Reputation").alias("reputation"), F.col("CreationDate").alias("creation_date"),
                    F.col("total_comment_count").cast("bigint")))


def spam_votes(votes: DataFrame) -> DataFrame:
    """Distinct spam votes (a vote delivered twice is one vote), as (vote Id, PostId)."""
    return (votes.filter(F.col("VoteTypeId") == SPAM_VOTE).select("Id", "PostId")
            .dropDuplicates(["Id"]))


def _post_with_owner(posts: DataFrame, users: DataFrame) -> DataFrame:
    p = posts.select(F.col("Id").alias("post_id"), F.col("PostTypeId").alias("post_type_id"),
                     F.col("Score").alias("score"), F.col("OwnerUserId").alias("owner_user_id"))
    u = users.select(F.col("Id").alias("_uid"), F.col("DisplayName").alias("display_name"),
                     F.col("Reputation").alias("reputation"))
    return (p.join(u, p["owner_user_id"] == u["_uid"])
            .select("post_id", "post_type_id", "score", "owner_user_id", "display_name", "reputation"))


def spam_posts(votes: DataFrame, posts: DataFrame, users: DataFrame) -> DataFrame:
    """One row per spam vote with the post it hit and that post's author.

    Votes stream past the posts one by one, so adaptive execution can split the posts
    that draw very many of them.
    """
    return spam_posts_by_vote(votes, posts, users).drop("vote_id")


def spam_posts_by_vote(votes: DataFrame, posts: DataFrame, users: DataFrame) -> DataFrame:
    """Like ``spam_posts`` with the vote's Id as ``vote_id`` (one row per distinct spam vote)."""
    sv = spam_votes(votes)
    return (sv.join(_post_with_owner(posts, users), sv["PostId"] == F.col("post_id"))
            .select(F.col("Id").alias("vote_id"), "post_id", "post_type_id", "score",
                    "owner_user_id", "display_name", "reputation"))


def spam_posts_crosscheck(votes: DataFrame, posts: DataFrame, users: DataFrame) -> DataFrame:
    """Rows by which ``spam_posts`` differs from its one-row-per-post variant.

    The variant keeps one vote of each post, so the difference is every other vote.
    """
    listed = spam_posts_by_vote(votes, posts, users)
    first = listed.groupBy("post_id").agg(F.min("vote_id").alias("_first"))
    return (listed.join(first, "post_id").filter(F.col("vote_id") != F.col("_first"))
            .select(F.lit("left").alias("side"), *[c for c in listed.columns if c != "vote_id"]))


def most_duplicated_authors(links: DataFrame, posts: DataFrame, users: DataFrame,
                            threshold: int = 100) -> DataFrame:
    """Authors whose posts are the target of more than ``threshold`` duplicate links."""
    per_target = (links.filter(F.col("LinkTypeId") == DUPLICATE_LINK)
                  .groupBy("RelatedPostId").agg(F.count(F.lit(1)).alias("_n")))
    owners = posts.filter(F.col("OwnerUserId").isNotNull()).select("Id", "OwnerUserId")
    per_owner = (per_target.join(owners, per_target["RelatedPostId"] == owners["Id"])
                 .groupBy("OwnerUserId").agg(F.sum("_n").alias("duplicated_questions_count"))
                 .filter(F.col("duplicated_questions_count") > threshold))
    joined = per_owner.join(users, per_owner["OwnerUserId"] == users["Id"])
    return (joined.select(F.col("Id").alias("id"), F.col("DisplayName").alias("display_name"),
                          F.col("UpVotes").alias("up_votes"), F.col("DownVotes").alias("down_votes"),
                          F.col("Reputation").alias("reputation"),
                          F.col("duplicated_questions_count").cast("bigint"))
            .orderBy(F.col("duplicated_questions_count").desc(), F.col("id")))


def day_time(hour) -> F.Column:
    """Night (0-5), Morning (6-11), Day (12-17) or Evening (18-23)."""
    return (F.when(hour < 6, "Night").when(hour < 12, "Morning").when(hour < 18, "Day")
            .when(hour < 24, "Evening"))


def duplicate_targets(links: DataFrame, posts: DataFrame) -> DataFrame:
    """Per duplicated question or answer: duplicate count, best duplicate score, time of day.

    Links are joined to their duplicate post and reduced per target before the
    target rows are attached, so a much-duplicated target costs one row in that join.
    """
    dups = posts.select(F.col("Id").alias("_dup_id"), F.col("Score").alias("_dup_score"))
    per_target = (links.filter(F.col("LinkTypeId") == DUPLICATE_LINK)
                  .join(dups, F.col("PostId") == F.col("_dup_id"))
                  .groupBy("RelatedPostId")
                  .agg(F.count(F.lit(1)).alias("duplicates_count"),
                       F.max("_dup_score").alias("max_score_duplicated")))
    targets = posts.filter(F.col("PostTypeId").isin(QUESTION, ANSWER)).select(
        "Id", "Title", "Score", "CreationDate")
    joined = per_target.join(targets, per_target["RelatedPostId"] == targets["Id"])
    return (joined.select(F.col("Id").alias("id"), F.col("Title").alias("title"),
                          F.col("Score").alias("score"), "max_score_duplicated",
                          F.col("duplicates_count").cast("bigint"),
                          day_time(F.hour("CreationDate")).alias("day_time"))
            .orderBy(F.col("duplicates_count").desc(), F.col("id")))


def duplicate_clusters(links: DataFrame) -> DataFrame:
    """Posts joined by duplicate links, followed transitively; each group is named by its
    smallest post id and carries its size."""
    dup = links.filter(F.col("LinkTypeId") == DUPLICATE_LINK)
    comp = connected_components(dup, "PostId", "RelatedPostId")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("post_id"), F.col("component").alias("cluster_id"), "cluster_size")


# Declared schemas of the forum dump tables.
USERS_SCHEMA = StructType([
    StructField("Id", LongType()), StructField("Reputation", IntegerType()),
    StructField("CreationDate", TimestampNTZType()), StructField("DisplayName", StringType()),
    StructField("LastAccessDate", TimestampNTZType()), StructField("WebsiteUrl", StringType()),
    StructField("Location", StringType()), StructField("AboutMe", StringType()),
    StructField("Views", IntegerType()), StructField("UpVotes", IntegerType()),
    StructField("DownVotes", IntegerType()), StructField("AccountId", LongType())])
POSTS_SCHEMA = StructType([
    StructField("Id", LongType()), StructField("PostTypeId", IntegerType()),
    StructField("AcceptedAnswerId", LongType()), StructField("ParentId", LongType()),
    StructField("CreationDate", TimestampNTZType()), StructField("Score", IntegerType()),
    StructField("ViewCount", IntegerType()), StructField("Body", StringType()),
    StructField("OwnerUserId", LongType()), StructField("OwnerDisplayName", StringType()),
    StructField("LastEditorUserId", LongType()), StructField("LastEditDate", TimestampNTZType()),
    StructField("LastActivityDate", TimestampNTZType()), StructField("Title", StringType()),
    StructField("Tags", StringType()), StructField("AnswerCount", IntegerType()),
    StructField("CommentCount", IntegerType()), StructField("FavoriteCount", IntegerType()),
    StructField("ClosedDate", TimestampNTZType()), StructField("ContentLicense", StringType())])
VOTES_SCHEMA = StructType([
    StructField("Id", LongType()), StructField("PostId", LongType()),
    StructField("VoteTypeId", IntegerType()), StructField("UserId", LongType()),
    StructField("CreationDate", TimestampNTZType()), StructField("BountyAmount", IntegerType())])
LINKS_SCHEMA = StructType([
    StructField("Id", LongType()), StructField("CreationDate", TimestampNTZType()),
    StructField("PostId", LongType()), StructField("RelatedPostId", LongType()),
    StructField("LinkTypeId", IntegerType())])
FORUM_SCHEMAS = {"forum_users": USERS_SCHEMA, "forum_posts": POSTS_SCHEMA,
                 "forum_votes": VOTES_SCHEMA, "post_links": LINKS_SCHEMA}


def ingest_forum_dump(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the four forum tables with their declared schemas and store each as a table.

    Rows with a null id or a value that does not fit the declared type go to
    ``<name>_quarantine``. Rows are otherwise stored as read. Returns one row per
    table: rows read, rows stored and rows set aside.
    """
    read_counts, stored, bad = {}, {}, {}
    for name, schema in FORUM_SCHEMAS.items():
        raw = read_table(spark, source_dir, name)
        good, quarantine = ingest_checked(raw, schema, schema.fields[0].name)
        stored[name] = save_table(good, name)
        bad[name] = save_table(quarantine, f"{name}_quarantine")
        read_counts[name] = raw
    rows_read = stored_row_counts(spark, read_counts, "table").withColumnRenamed("rows", "rows_read")
    rows_stored = stored_row_counts(spark, stored, "table").withColumnRenamed("rows", "rows_stored")
    bad_rows = stored_row_counts(spark, bad, "table").withColumnRenamed("rows", "bad_rows")
    return rows_read.join(rows_stored, "table").join(bad_rows, "table").select(
        "table", "rows_read", "rows_stored", "bad_rows")


def _tables(spark: SparkSession, source_dir: str):
    return (read_table(spark, source_dir, "forum_users"), read_table(spark, source_dir, "forum_posts"),
            read_table(spark, source_dir, "forum_votes"), read_table(spark, source_dir, "post_links"))


def forum_report(spark: SparkSession, source_dir: str, k: int = 10, threshold: int = 100) -> DataFrame:
    """Run the five forum analyses and store each as a table named after it."""
    return store_forum_results(*_tables(spark, source_dir), k, threshold)


def forum_csv_report(spark: SparkSession, source_dir: str, k: int = 10, threshold: int = 100) -> DataFrame:
    """Load a folder of forum CSV files, store each as a table and run the five analyses on them.

    Types are found from the values. Returns one row per table and column: its type, the table's rows
    and the column's nulls.
    """
    tables = {name: save_table(load_csv(spark, f"{source_dir.rstrip('/')}/{name}.csv*"), name) for name in (*FORUM_SCHEMAS, "forum_comments")}
    store_forum_results(*[tables[name] for name in ("forum_users", "forum_posts", "forum_votes", "post_links")], k, threshold)
    profiles = [null_profile(table).select(F.lit(name).alias("table"), "column", "type", (F.col("non_null") + F.col("nulls")).alias("rows"), "nulls")
                for name, table in tables.items()]
    return reduce(DataFrame.unionByName, profiles)


def store_forum_results(users: DataFrame, posts: DataFrame, votes: DataFrame, links: DataFrame, k: int = 10,
                        threshold: int = 100) -> DataFrame:
    """Store the five analyses of these tables under their names; one row per analysis with its rows."""
    results = {
        "monthly_signups": monthly_signups(users),
        "top_commented_answerers": top_commented_answerers(posts, users, k),
        "spam_posts": spam_posts(votes, posts, users),
        "most_duplicated_authors": most_duplicated_authors(links, posts, users, threshold),
        "duplicate_targets": duplicate_targets(links, posts),
    }
    stored = {name: save_table(df, name) for name, df in results.items()}
    return stored_row_counts(users.sparkSession, stored, "analysis")


def run_monthly_signups(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_signups(read_table(spark, source_dir, "forum_users"))


def run_top_commented_answerers(spark: SparkSession, source_dir: str) -> DataFrame:
    users, posts, _, _ = _tables(spark, source_dir)
    return top_commented_answerers(posts, users)


def run_spam_posts(spark: SparkSession, source_dir: str) -> DataFrame:
    users, posts, votes, _ = _tables(spark, source_dir)
    return spam_posts(votes, posts, users)


def run_spam_posts_crosscheck(spark: SparkSession, source_dir: str) -> DataFrame:
    users, posts, votes, _ = _tables(spark, source_dir)
    return spam_posts_crosscheck(votes, posts, users)


def run_most_duplicated_authors(spark: SparkSession, source_dir: str) -> DataFrame:
    users, posts, _, links = _tables(spark, source_dir)
    return most_duplicated_authors(links, posts, users)


def run_duplicate_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    _, posts, _, links = _tables(spark, source_dir)
    return duplicate_targets(links, posts)


def run_duplicate_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_clusters(read_table(spark, source_dir, "post_links"))


def run_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return null_profile(read_table(spark, source_dir, "forum_posts"))


# The same results stated as SQL (DuckDB dialect) for the forum analyses, over views named like the tables.
MONTHLY_SIGNUPS_SQL = """
SELECT strftime(CreationDate, '%Y') AS year, strftime(CreationDate, '%m') AS month,
       CAST(count(*) AS BIGINT) AS total_accounts_count,
       CAST(avg(Reputation) AS DOUBLE) AS average_reputation
FROM forum_users GROUP BY 1, 2
"""

TOP_COMMENTED_ANSWERERS_SQL = """
WITH t AS (SELECT OwnerUserId, sum(CommentCount) AS total FROM forum_posts
           WHERE PostTypeId = 2 AND OwnerUserId IS NOT NULL GROUP BY OwnerUserId)
SELECT u.DisplayName AS display_name, u.Location AS location, u.Reputation AS reputation,
       u.CreationDate AS creation_date, CAST(t.total AS BIGINT) AS total_comment_count
FROM t JOIN forum_users u ON u.Id = t.OwnerUserId
ORDER BY t.total DESC, u.Id LIMIT 10
"""

SPAM_POSTS_SQL = """
WITH v AS (SELECT DISTINCT Id, PostId FROM forum_votes WHERE VoteTypeId = 12)
SELECT p.Id AS post_id, p.PostTypeId AS post_type_id, p.Score AS score,
       p.OwnerUserId AS owner_user_id, u.DisplayName AS display_name, u.Reputation AS reputation
FROM v JOIN forum_posts p ON p.Id = v.PostId JOIN forum_users u ON u.Id = p.OwnerUserId
"""

SPAM_POSTS_CROSSCHECK_SQL = """
WITH v AS (SELECT DISTINCT Id, PostId FROM forum_votes WHERE VoteTypeId = 12),
a AS (SELECT p.Id AS post_id, p.PostTypeId AS post_type_id, p.Score AS score,
             p.OwnerUserId AS owner_user_id, u.DisplayName AS display_name, u.Reputation AS reputation
      FROM v JOIN forum_posts p ON p.Id = v.PostId JOIN forum_users u ON u.Id = p.OwnerUserId),
b AS (SELECT DISTINCT * FROM a)
SELECT 'left' AS side, * FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM b)
UNION ALL
SELECT 'right' AS side, * FROM (SELECT * FROM b EXCEPT ALL SELECT * FROM a)
"""

MOST_DUPLICATED_AUTHORS_SQL = """
WITH c AS (SELECT p.OwnerUserId AS uid, count(*) AS n
           FROM post_links l JOIN forum_posts p ON p.Id = l.RelatedPostId
           WHERE l.LinkTypeId = 3 AND p.OwnerUserId IS NOT NULL GROUP BY p.OwnerUserId)
SELECT u.Id AS id, u.DisplayName AS display_name, u.UpVotes AS up_votes, u.DownVotes AS down_votes,
       u.Reputation AS reputation, CAST(c.n AS BIGINT) AS duplicated_questions_count
FROM c JOIN forum_users u ON u.Id = c.uid WHERE c.n > 100
ORDER BY c.n DESC, u.Id
"""

DUPLICATE_TARGETS_SQL = """
WITH d AS (SELECT l.RelatedPostId AS tid, count(*) AS n, max(dp.Score) AS best
           FROM post_links l JOIN forum_posts dp ON dp.Id = l.PostId
           WHERE l.LinkTypeId = 3 GROUP BY l.RelatedPostId)
SELECT t.Id AS id, t.Title AS title, t.Score AS score, d.best AS max_score_duplicated,
       CAST(d.n AS BIGINT) AS duplicates_count,
       CASE WHEN hour(t.CreationDate) < 6 THEN 'Night' WHEN hour(t.CreationDate) < 12 THEN 'Morning'
            WHEN hour(t.CreationDate) < 18 THEN 'Day' ELSE 'Evening' END AS day_time
FROM d JOIN forum_posts t ON t.Id = d.tid WHERE t.PostTypeId IN (1, 2)
ORDER BY d.n DESC, t.Id
"""

NULL_PROFILE_SQL = """
WITH c AS (SELECT column_name, CAST(ordinal_position AS INTEGER) AS position,
                  CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
                                 WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                                 WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END AS type
           FROM information_schema.columns WHERE table_name = 'forum_posts'),
t AS (SELECT COLUMNS(*)::VARCHAR FROM forum_posts),
u AS (UNPIVOT t ON COLUMNS(*) INTO NAME col VALUE v),
n AS (SELECT col, count(*) AS non_null FROM u GROUP BY col)
SELECT c.position, c.column_name AS "column", c.type,
       CAST(coalesce(n.non_null, 0) AS BIGINT) AS non_null,
       CAST((SELECT count(*) FROM forum_posts) - coalesce(n.non_null, 0) AS BIGINT) AS nulls
FROM c LEFT JOIN n ON n.col = c.column_name
"""

DUPLICATE_CLUSTERS_SQL = """
WITH RECURSIVE e AS (
  SELECT PostId AS a, RelatedPostId AS b FROM post_links WHERE LinkTypeId = 3
  UNION SELECT RelatedPostId, PostId FROM post_links WHERE LinkTypeId = 3),
reach(n, c) AS (SELECT DISTINCT a, a FROM e
                UNION SELECT e.b, reach.c FROM reach JOIN e ON e.a = reach.n),
comp AS (SELECT n, min(c) AS cluster_id FROM reach GROUP BY n)
SELECT n AS post_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM comp
"""
