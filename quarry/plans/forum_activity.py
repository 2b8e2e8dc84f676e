"""How questions get answered, and who comments, over the forum tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ordered import exact_quantiles, running_totals
from quarry.plans.forum import ANSWER, QUESTION
from quarry.session import new_run_dir
from quarry.sources.catalog import sql_over_frames
from quarry.sources.files import read_table
from quarry.sources.merge import merge_by_key


def tag_response_report(posts: DataFrame) -> DataFrame:
    """Per question tag: questions, how many were answered or accepted, and the median hours
    until the first answer (NULL if no question was answered).

    Tags are written ``<a><b>``; a tag repeated within a question counts once.
    """
    first = (posts.filter(F.col("PostTypeId") == ANSWER).groupBy(F.col("ParentId").alias("Id"))
             .agg(F.min("CreationDate").alias("_answered")))
    hours = F.timestamp_diff("MICROSECOND", F.col("CreationDate"), F.col("_answered")) / F.lit(3.6e9)
    tags = F.array_distinct(F.regexp_extract_all("Tags", F.lit("<([^>]+)>"), F.lit(1)))
    tagged = (posts.filter(F.col("PostTypeId") == QUESTION).select("Id", "Tags", "CreationDate", "AcceptedAnswerId")
              .join(first, "Id", "left")
              .select(F.explode(tags).alias("tag"), "AcceptedAnswerId", hours.alias("hours")))
    counts = tagged.groupBy("tag").agg(F.count(F.lit(1)).alias("questions"), F.count("hours").alias("answered"),
                                       F.count("AcceptedAnswerId").alias("accepted"))
    median = exact_quantiles(tagged, "hours", [0.5], ["tag"], names=["median_hours"]).drop("n")
    return counts.join(median, "tag", "left")


def first_answers(posts: DataFrame) -> DataFrame:
    """Questions (Id, CreationDate) with the time of their earliest answer as ``answered`` (NULL if none)."""
    first = (posts.filter(F.col("PostTypeId") == ANSWER).groupBy(F.col("ParentId").alias("Id")).agg(F.min("CreationDate").alias("answered")))
    return posts.filter(F.col("PostTypeId") == QUESTION).select("Id", "CreationDate").join(first, "Id", "left")


def reply_times_by_hour(posts: DataFrame) -> DataFrame:
    """Median hours to the first answer by the hour of asking, and how far that is from the overall median."""
    asked = first_answers(posts).select(F.hour("CreationDate").alias("hour"), (
        F.timestamp_diff("MICROSECOND", F.col("CreationDate"), F.col("answered")) / F.lit(3.6e9)).alias("waited"))
    counts = asked.groupBy("hour").agg(F.count(F.lit(1)).alias("questions"), F.count("waited").alias("answered"))
    median = exact_quantiles(asked, "waited", [0.5], ["hour"], names=["median_hours"]).drop("n")
    overall = asked.agg(F.median("waited").alias("_overall"))
    none = F.lit(0).cast("bigint")
    return (posts.sparkSession.range(24).select(F.col("id").cast("int").alias("hour")).join(counts, "hour", "left").join(median, "hour", "left")
            .crossJoin(F.broadcast(overall))
            .select("hour", F.coalesce("questions", none).alias("questions"), F.coalesce("answered", none).alias("answered"), "median_hours",
                    (F.col("median_hours") - F.col("_overall")).alias("difference")))


def time_to_answer_curve(posts: DataFrame) -> DataFrame:
    """Share of questions still open after each hour at which one got its first answer.

    A question without an answer counts for as long as it was watched, up to the newest post, and
    then leaves the reckoning without lowering the share (the product-limit estimate). Questions are
    reduced to one row per hour before anything is put in order.
    """
    end = F.coalesce("answered", "_newest")
    hours = F.greatest(F.lit(0), F.timestamp_diff("HOUR", F.col("CreationDate"), end)).cast("bigint")
    watched = first_answers(posts).crossJoin(F.broadcast(posts.agg(F.max("CreationDate").alias("_newest"))))
    ends = watched.groupBy(hours.alias("hour")).agg(F.count(F.lit(1)).alias("n"), F.count("answered").alias("answered"))
    at_risk = running_totals(ends, "hour", ["n"]).select("hour", "answered", (F.col("n_total") - F.col("n_before")).alias("at_risk"))
    # Shares multiply, so their logarithms add up; the last question answered brings the share to 0.
    rest = 1 - F.col("answered") / F.col("at_risk")
    steps = (at_risk.filter("answered > 0").withColumn("closed", (rest <= 0).cast("int"))
             .withColumn("log", F.when(rest > 0, F.ln(rest)).otherwise(0.0)))
    log, closed = F.col("log_before") + F.col("log"), F.col("closed_before") + F.col("closed")
    return running_totals(steps, "hour", ["log", "closed"]).select(
        "hour", "at_risk", "answered", F.when(closed > 0, 0.0).otherwise(F.exp(log)).alias("open_share"))


def store_commenter_days(comments: DataFrame, path: str) -> DataFrame:
    """Store one summary per day: its comments and a mergeable sketch of who commented.

    Days held by ``comments`` replace their earlier summaries; other days stay. So a new day costs
    its own comments and the summaries of its year. Returns the stored summaries.
    """
    days = (comments.groupBy(F.to_date("CreationDate").alias("day"))
            .agg(F.count(F.lit(1)).alias("comments"), F.hll_sketch_agg("UserId", F.lit(14)).alias("users")))
    return merge_by_key(comments.sparkSession, days, path, ["day"], part=F.year("day"))


def active_commenters(days: DataFrame) -> DataFrame:
    """Comments and distinct users per day, week (from Monday) and month, from the daily summaries alone.

    User counts are estimates with a standard error below 1%.
    """
    starts = [F.struct(F.lit(name).alias("period"), start.cast("date").alias("start"))
              for name, start in (("day", F.col("day")), ("week", F.trunc("day", "week")), ("month", F.trunc("day", "month")))]
    return (days.select(F.explode(F.array(*starts)).alias("_p"), "comments", "users").groupBy("_p.period", "_p.start")
            .agg(F.sum("comments").alias("comments"), F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("users")), F.lit(0)).cast("double").alias("users")))


# Users who comment more than they post. Also valid in DuckDB.
FREQUENT_COMMENTERS = """
WITH Written AS (SELECT OwnerUserId, COUNT(*) AS posts FROM Posts WHERE PostTypeId IN (1, 2) GROUP BY OwnerUserId)
SELECT u.Id AS id, u.DisplayName AS display_name, c.comments, c.comment_score, COALESCE(w.posts, 0) AS posts
FROM (SELECT UserId, COUNT(*) AS comments, SUM(Score) AS comment_score FROM Comments GROUP BY UserId) c
JOIN Users u ON u.Id = c.UserId LEFT JOIN Written w ON w.OwnerUserId = u.Id
WHERE c.comments > COALESCE(w.posts, 0)
"""


def run_tag_response_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return tag_response_report(read_table(spark, source_dir, "forum_posts"))


def run_reply_times_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return reply_times_by_hour(read_table(spark, source_dir, "forum_posts"))


def run_time_to_answer_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return time_to_answer_curve(read_table(spark, source_dir, "forum_posts"))


def run_active_commenters(spark: SparkSession, source_dir: str) -> DataFrame:
    path = f"{new_run_dir(spark, 'commenters')}/days"
    return active_commenters(store_commenter_days(read_table(spark, source_dir, "forum_comments"), path))


def run_forum_sql(spark: SparkSession, source_dir: str, query: str = FREQUENT_COMMENTERS) -> DataFrame:
    """Run SQL over the forum's ``Users``, ``Posts`` and ``Comments``."""
    return sql_over_frames(spark, query, Users=read_table(spark, source_dir, "forum_users"),
                           Posts=read_table(spark, source_dir, "forum_posts"),
                           Comments=read_table(spark, source_dir, "forum_comments"))


# The same results stated as SQL (DuckDB dialect).
TAG_RESPONSE_REPORT_SQL = """
WITH t AS (SELECT Id, CreationDate, AcceptedAnswerId, unnest(list_distinct(regexp_extract_all(Tags, '<([^>]+)>', 1))) AS tag
           FROM forum_posts WHERE PostTypeId = 1),
a AS (SELECT ParentId, min(CreationDate) AS answered FROM forum_posts WHERE PostTypeId = 2 GROUP BY ParentId)
SELECT tag, count(*) AS questions, count(answered) AS answered, count(AcceptedAnswerId) AS accepted,
       quantile_cont((epoch_us(answered) - epoch_us(CreationDate)) / 3.6e9, 0.5) AS median_hours
FROM t LEFT JOIN a ON a.ParentId = t.Id GROUP BY tag
"""

FREQUENT_COMMENTERS_SQL = f"""
WITH Users AS (SELECT * FROM forum_users), Posts AS (SELECT * FROM forum_posts),
Comments AS (SELECT * FROM forum_comments)
SELECT * FROM ({FREQUENT_COMMENTERS})
"""

_FIRST_ANSWERS = """
WITH a AS (SELECT ParentId, min(CreationDate) AS answered FROM forum_posts WHERE PostTypeId = 2 GROUP BY ParentId),
q AS (SELECT CreationDate, answered FROM forum_posts LEFT JOIN a ON a.ParentId = Id WHERE PostTypeId = 1)
"""

REPLY_TIMES_BY_HOUR_SQL = _FIRST_ANSWERS + """
, h AS (SELECT CAST(hour(CreationDate) AS INTEGER) AS hour, (epoch_us(answered) - epoch_us(CreationDate)) / 3.6e9 AS waited FROM q)
SELECT CAST(r.hour AS INTEGER) AS hour, count(h.hour) AS questions, count(waited) AS answered, median(waited) AS median_hours,
       median(waited) - (SELECT median(waited) FROM h) AS difference
FROM range(24) r(hour) LEFT JOIN h ON h.hour = r.hour GROUP BY r.hour
"""

TIME_TO_ANSWER_CURVE_SQL = _FIRST_ANSWERS + """
, t AS (SELECT greatest(0, (epoch_us(coalesce(answered, (SELECT max(CreationDate) FROM forum_posts))) - epoch_us(CreationDate))
                           // 3600000000) AS hour, answered FROM q),
e AS (SELECT hour, count(answered) AS answered, (SELECT count(*) FROM t o WHERE o.hour >= t.hour) AS at_risk FROM t GROUP BY hour)
SELECT hour, at_risk, answered, product(1 - answered / at_risk) OVER (ORDER BY hour) AS open_share FROM e WHERE answered > 0
"""
