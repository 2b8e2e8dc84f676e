from pyspark.sql import functions as F

from quarry.plans import forum
from tests.oracle import assert_same_rows


def test_monthly_signups_matches_sql(spark, sf001):
    n = assert_same_rows(forum.run_monthly_signups(spark, sf001), forum.MONTHLY_SIGNUPS_SQL, sf001)
    assert n > 0


def test_top_commented_answerers_matches_sql_in_order(spark, sf001):
    n = assert_same_rows(forum.run_top_commented_answerers(spark, sf001),
                         forum.TOP_COMMENTED_ANSWERERS_SQL, sf001, ordered=True)
    assert n == 10


def test_spam_posts_matches_sql(spark, sf001):
    assert assert_same_rows(forum.run_spam_posts(spark, sf001), forum.SPAM_POSTS_SQL, sf001) > 0


def test_spam_posts_crosscheck_matches_sql(spark, sf001):
    assert_same_rows(forum.run_spam_posts_crosscheck(spark, sf001),
                     forum.SPAM_POSTS_CROSSCHECK_SQL, sf001)


def test_most_duplicated_authors_matches_sql(spark, sf001):
    assert_same_rows(forum.run_most_duplicated_authors(spark, sf001),
                     forum.MOST_DUPLICATED_AUTHORS_SQL, sf001, ordered=True)


def test_duplicate_targets_matches_sql_in_order(spark, sf001):
    n = assert_same_rows(forum.run_duplicate_targets(spark, sf001), forum.DUPLICATE_TARGETS_SQL,
                         sf001, ordered=True)
    assert n > 0


def test_spam_posts_keeps_one_row_per_vote(spark):
    votes = spark.createDataFrame([(1, 10, 12), (2, 10, 12), (2, 10, 12), (3, 11, 2)],
                                  "Id long, PostId long, VoteTypeId int")
    posts = spark.createDataFrame([(10, 1, 5, 7), (11, 2, 1, None)],
                                  "Id long, PostTypeId int, Score int, OwnerUserId long")
    users = spark.createDataFrame([(7, "ann", 100)], "Id long, DisplayName string, Reputation int")
    rows = forum.spam_posts(votes, posts, users).collect()
    assert len(rows) == 2 and all(r.post_id == 10 for r in rows)
    diff = forum.spam_posts_crosscheck(votes, posts, users).collect()
    assert [(r.side, r.post_id) for r in diff] == [("left", 10)]


def test_duplicate_targets_day_time_and_untitled(spark):
    posts = spark.createDataFrame(
        [(1, 1, None, 3, "2020-01-01 05:00:00"), (2, 1, "b", 1, "2020-01-01 06:00:00"),
         (3, 2, "c", 2, "2020-01-01 12:00:00"), (4, 1, "d", 9, "2020-01-01 18:00:00"),
         (5, 1, "e", 4, "2020-01-01 00:00:00")],
        "Id long, PostTypeId int, Title string, Score int, CreationDate string"
    ).withColumn("CreationDate", F.col("CreationDate").cast("timestamp_ntz"))
    links = spark.createDataFrame([(5, 1, 3), (5, 2, 3), (4, 3, 3), (4, 4, 3), (5, 4, 1)],
                                  "PostId long, RelatedPostId long, LinkTypeId int")
    got = {r.id: (r.title, r.day_time, r.max_score_duplicated)
           for r in forum.duplicate_targets(links, posts).collect()}
    assert got == {1: (None, "Night", 4), 2: ("b", "Morning", 4), 3: ("c", "Day", 9),
                   4: ("d", "Evening", 9)}


def test_duplicate_clusters_match_union_find(spark, sf001):
    import pandas as pd
    links = pd.read_parquet(f"{sf001}/post_links.parquet")
    links = links[links.LinkTypeId == 3]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in zip(links.PostId, links.RelatedPostId):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    expected = {n: find(n) for n in list(parent)}
    sizes = pd.Series(list(expected.values())).value_counts().to_dict()
    got = {r.post_id: (r.cluster_id, r.cluster_size)
           for r in forum.run_duplicate_clusters(spark, sf001).collect()}
    assert got == {n: (c, sizes[c]) for n, c in expected.items()}


def test_null_profile_counts_match_pandas(spark, sf001):
    import pandas as pd
    pdf = pd.read_parquet(f"{sf001}/forum_posts.parquet")
    rows = forum.run_null_profile(spark, sf001).orderBy("position").collect()
    assert [r.column for r in rows] == list(pdf.columns)
    for r in rows:
        assert r.nulls == int(pdf[r.column].isna().sum())
        assert r.non_null + r.nulls == len(pdf)
    assert {r.type for r in rows} <= {"bigint", "int", "string", "timestamp_ntz"}


def test_null_profile_matches_sql(spark, sf001):
    assert assert_same_rows(forum.run_null_profile(spark, sf001), forum.NULL_PROFILE_SQL, sf001) == 20


def test_duplicate_clusters_match_sql(spark, sf001):
    assert assert_same_rows(forum.run_duplicate_clusters(spark, sf001), forum.DUPLICATE_CLUSTERS_SQL, sf001) > 0


def test_top_answerers_ignore_ownerless_answers_and_break_ties_by_id(spark):
    posts = spark.createDataFrame([(1, 2, None, 50), (2, 2, 7, 5), (3, 2, 3, 5), (4, 1, 9, 99), (5, 2, 8, 1)],
                                  "Id long, PostTypeId int, OwnerUserId long, CommentCount int")
    users = spark.createDataFrame([(u, f"u{u}", None, 1, None) for u in (3, 7, 8, 9)],
                                  "Id long, DisplayName string, Location string, Reputation int, "
                                  "CreationDate timestamp_ntz")
    got = [(r.display_name, r.total_comment_count) for r in forum.top_commented_answerers(posts, users, 2).collect()]
    assert got == [("u3", 5), ("u7", 5)]


def test_duplicate_authors_threshold_is_strict(spark):
    links = spark.createDataFrame([(i, 100, 3) for i in range(3)] + [(i, 200, 3) for i in range(2)],
                                  "PostId long, RelatedPostId long, LinkTypeId int")
    posts = spark.createDataFrame([(100, 1), (200, 2)], "Id long, OwnerUserId long")
    users = spark.createDataFrame([(1, "a", 0, 0, 1), (2, "b", 0, 0, 1)],
                                  "Id long, DisplayName string, UpVotes int, DownVotes int, Reputation int")
    got = [(r.id, r.duplicated_questions_count) for r in forum.most_duplicated_authors(links, posts, users, 2).collect()]
    assert got == [(1, 3)]
