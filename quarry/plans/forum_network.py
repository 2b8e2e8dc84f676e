"""Who matters to whom on the forum: influence through answers, and circles of commenting users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.forum import ANSWER, QUESTION
from quarry.session import new_run_dir, remove_own_folder
from quarry.sources.files import read_table

STEPS_PER_ROUND = 5


def answer_links(posts: DataFrame) -> DataFrame:
    """Rows (asker, answerer, links) of answers to other users' questions."""
    questions = posts.filter(F.col("PostTypeId") == QUESTION).select(F.col("Id").alias("ParentId"), F.col("OwnerUserId").alias("asker"))
    return (posts.filter(F.col("PostTypeId") == ANSWER).select("ParentId", F.col("OwnerUserId").alias("answerer"))
            .join(questions, "ParentId").filter("asker <> answerer").groupBy("asker", "answerer").agg(F.count(F.lit(1)).alias("links")))


def answer_influence(posts: DataFrame, damping: float = 0.85, exact_to: float = 1e-6) -> DataFrame:
    """Users by influence: an answer counts for more when the asker is influential.

    Scores follow random readers who go from askers to those who answered them, start anew with
    probability 1 - ``damping`` and also where nobody answered. All new starts are alike, so scores are
    in proportion to 1 + A1 + AA1 + ..., A being one damped step; terms are added until they change no
    score by more than ``exact_to``. Each round is stored, which keeps the plan short. Scores sum to 1.
    """
    spark, run = posts.sparkSession, new_run_dir(posts.sparkSession, "influence")
    share = F.lit(damping) * F.col("links") / F.sum("links").over(Window.partitionBy("asker"))
    answer_links(posts).withColumn("share", share).write.parquet(f"{run}/links")
    links = spark.read.parquet(f"{run}/links")
    answered = links.select(F.col("answerer").alias("user_id"), "links")
    asked = links.select(F.col("asker").alias("user_id"), F.lit(0).cast("bigint").alias("links"))
    (answered.unionByName(asked).groupBy("user_id").agg(F.sum("links").alias("answers"))
     .withColumns({"weight": F.lit(1.0), "term": F.lit(1.0)}).write.parquet(f"{run}/round-0"))
    done = 0
    while True:
        users = spark.read.parquet(f"{run}/round-{done}")
        for _ in range(STEPS_PER_ROUND):
            given = (links.join(users.select(F.col("user_id").alias("asker"), "term"), "asker")
                     .groupBy(F.col("answerer").alias("user_id")).agg(F.sum(F.col("share") * F.col("term")).alias("_given")))
            term = F.coalesce("_given", F.lit(0.0))
            users = users.join(given, "user_id", "left").select("user_id", "answers", (F.col("weight") + term).alias("weight"), term.alias("term"))
        done += 1
        users.write.parquet(f"{run}/round-{done}")
        remove_own_folder(spark, f"{run}/round-{done - 1}")
        users = spark.read.parquet(f"{run}/round-{done}")
        total, change = users.agg(F.sum("weight"), F.max(F.col("term") / F.col("weight"))).first()
        if (change or 0.0) <= exact_to:
            return users.select("user_id", "answers", (F.col("weight") / F.lit(total or 1.0)).alias("score"))


def commenter_triangles(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Per user: partners by comments on each other's posts, and triangles of mutual partners.

    Every pair points from the user with fewer partners to the one with more. A user then has few
    outgoing pairs, however many partners, so pairing these up stays cheap for hubs too.
    """
    spark, run = posts.sparkSession, new_run_dir(posts.sparkSession, "triangles")
    owners = posts.filter("OwnerUserId IS NOT NULL").select(F.col("Id").alias("PostId"), F.col("OwnerUserId").alias("owner"))
    met = (comments.filter("UserId IS NOT NULL").select("PostId", F.col("UserId").alias("user")).distinct()
           .join(owners, "PostId").filter("user <> owner"))
    met.select(F.least("user", "owner").alias("a"), F.greatest("user", "owner").alias("b")).distinct().write.parquet(f"{run}/pairs")
    pairs = spark.read.parquet(f"{run}/pairs")
    partners = (pairs.select(F.explode(F.array("a", "b")).alias("user_id")).groupBy("user_id").agg(F.count(F.lit(1)).alias("partners")))
    degree = lambda end: partners.select(F.col("user_id").alias(end), F.struct(F.col("partners"), F.col("user_id").alias("id")).alias(f"_{end}"))
    (pairs.join(degree("a"), "a").join(degree("b"), "b")
     .select(F.least("_a", "_b").alias("from"), F.greatest("_a", "_b").alias("to")).write.parquet(f"{run}/directed"))
    directed = spark.read.parquet(f"{run}/directed")
    second = directed.select("from", F.col("to").alias("third"))
    closing = directed.select(F.col("from").alias("to"), F.col("to").alias("third"))
    triangles = (directed.join(second, "from").filter(F.col("to") < F.col("third")).join(closing, ["to", "third"])
                 .select(F.explode(F.array("from.id", "to.id", "third.id")).alias("user_id"))
                 .groupBy("user_id").agg(F.count(F.lit(1)).alias("triangles")))
    count = F.coalesce("triangles", F.lit(0))
    return (partners.join(triangles, "user_id", "left")
            .select("user_id", "partners", count.alias("triangles"),
                    F.try_divide(count.cast("double"), F.col("partners") * (F.col("partners") - 1) / 2).alias("clustering")))


def run_answer_influence(spark: SparkSession, source_dir: str) -> DataFrame:
    return answer_influence(read_table(spark, source_dir, "forum_posts"))


def run_commenter_triangles(spark: SparkSession, source_dir: str) -> DataFrame:
    return commenter_triangles(read_table(spark, source_dir, "forum_comments"), read_table(spark, source_dir, "forum_posts"))


# The same result stated as SQL (DuckDB dialect), by joining all pairs three times.
COMMENTER_TRIANGLES_SQL = """
WITH p AS (SELECT DISTINCT c.UserId AS a, o.OwnerUserId AS b FROM forum_comments c JOIN forum_posts o ON o.Id = c.PostId
           WHERE c.UserId <> o.OwnerUserId),
e AS (SELECT a, b FROM p UNION SELECT b, a FROM p),
d AS (SELECT a, count(*) AS n FROM e GROUP BY a),
t AS (SELECT x.a, count(*) AS n FROM e x JOIN e y ON y.a = x.b JOIN e z ON z.a = y.b AND z.b = x.a WHERE x.b < y.b GROUP BY x.a)
SELECT d.a AS user_id, d.n AS partners, coalesce(t.n, 0) AS triangles,
       CASE WHEN d.n > 1 THEN coalesce(t.n, 0) / (d.n * (d.n - 1) / 2) END AS clustering
FROM d LEFT JOIN t ON t.a = d.a
"""
