import os
import uuid

import numpy as np
import pytest
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from quarry.plans import forum
from quarry.streaming import jobs
from tests.oracle import assert_same_rows


def _split_files(path, folder, parts, shuffle_seed):
    """Write the table at ``path`` as ``parts`` files in a shuffled order, repeating a few
    rows in the last file, as re-deliveries would."""
    os.makedirs(folder)
    table = pq.read_table(path)
    order = np.random.default_rng(shuffle_seed).permutation(table.num_rows)
    again = order[: max(1, table.num_rows // 50)]
    for i in range(parts):
        idx = order[i::parts]
        if i == parts - 1:
            idx = np.concatenate([idx, again])
        pq.write_table(table.take(idx), f"{folder}/part-{i:03d}.parquet")
    return folder


def test_spam_stream_survives_restart(spark, sf001, scratch):
    run = f"{scratch}/{uuid.uuid4().hex}"
    src = _split_files(f"{sf001}/forum_votes.parquet", f"{run}/in", 6, 7)
    posts = spark.read.parquet(f"{sf001}/forum_posts.parquet")
    users = spark.read.parquet(f"{sf001}/forum_users.parquet")
    opts = {"max_files_per_trigger": 1}
    jobs.spam_posts_stream(spark, src, posts, users, f"{run}/t", f"{run}/c", stop_after_batches=2, **opts)
    got = jobs.spam_posts_stream(spark, src, posts, users, f"{run}/t", f"{run}/c", **opts)
    expected = forum.spam_posts_by_vote(spark.read.parquet(f"{sf001}/forum_votes.parquet"), posts, users)
    assert got.count() == got.select("vote_id").distinct().count()
    assert sorted(map(tuple, got.select(*expected.columns).collect())) == sorted(map(tuple, expected.collect()))


def test_snapshot_stream_keeps_each_snapshot_once(spark, sf001, scratch):
    run = f"{scratch}/{uuid.uuid4().hex}"
    src = _split_files(f"{sf001}/player_snapshots.parquet", f"{run}/in", 5, 3)
    opts = {"max_files_per_trigger": 2}
    jobs.snapshot_stream_ingest(spark, src, f"{run}/t", f"{run}/c", stop_after_batches=1, **opts)
    got = jobs.snapshot_stream_ingest(spark, src, f"{run}/t", f"{run}/c", **opts)
    expected = spark.read.parquet(f"{sf001}/player_snapshots.parquet").dropDuplicates(["player_tag", "date"])
    assert got.count() == expected.count()
    assert got.select(*expected.columns).exceptAll(expected).count() == 0


def test_votes_upsert_is_idempotent_over_batch_splits(spark, sf001, scratch):
    table = f"{scratch}/{uuid.uuid4().hex}"
    votes = spark.read.parquet(f"{sf001}/forum_votes.parquet")
    first, second = votes.randomSplit([0.5, 0.5], seed=1)
    jobs.votes_upsert(spark, second, table)
    jobs.votes_upsert(spark, first, table)
    got = jobs.votes_upsert(spark, first, table)
    assert got.count() == votes.select("Id").distinct().count()
    assert got.select("id").distinct().count() == got.count()


def test_latest_snapshot_upsert_ignores_older_rows(spark, sf001, scratch):
    table = f"{scratch}/{uuid.uuid4().hex}"
    snaps = spark.read.parquet(f"{sf001}/player_snapshots.parquet")
    newer = snaps.filter(F.col("date") >= "2024-01-01")
    older = snaps.filter(F.col("date") < "2024-01-01")
    jobs.latest_snapshot_upsert(spark, newer, table)
    got = jobs.latest_snapshot_upsert(spark, older, table)
    latest = snaps.groupBy("player_tag").agg(F.max("date").alias("date"))
    joined = got.join(latest, ["player_tag", "date"])
    assert got.count() == latest.count() == joined.count()


@pytest.mark.parametrize("fn,sql", [
    ("run_forum_votes_upsert", "FORUM_VOTES_UPSERT_SQL"),
    ("run_spam_posts_stream", "SPAM_POSTS_STREAM_SQL"),
    ("run_snapshot_stream_ingest", "SNAPSHOT_STREAM_INGEST_SQL"),
    ("run_player_latest_upsert", "PLAYER_LATEST_UPSERT_SQL"),
])
def test_incremental_jobs_match_sql(spark, sf001, fn, sql):
    assert assert_same_rows(getattr(jobs, fn)(spark, sf001), getattr(jobs, sql), sf001) > 0


def test_registered_jobs_resume_and_leave_the_table_unchanged(spark, sf001):
    for run in (jobs.run_spam_posts_stream, jobs.run_forum_votes_upsert, jobs.run_player_latest_upsert):
        first = run(spark, sf001)
        rows = sorted(map(str, first.collect()))
        assert sorted(map(str, run(spark, sf001).collect())) == rows


def test_merge_takes_the_changed_vote_and_touches_one_partition(spark, scratch):
    table = f"{scratch}/{uuid.uuid4().hex}"
    schema = "Id long, PostId long, VoteTypeId int, UserId long, CreationDate timestamp_ntz, BountyAmount int"
    votes = [(5, 9, 2, None, None, None), (7_000_000, 1, 2, None, None, None)]
    jobs.votes_upsert(spark, spark.createDataFrame(votes, schema), table)
    before = {f for f in _files(table) if "_bucket=7" in f}
    got = jobs.votes_upsert(spark, spark.createDataFrame([(5, 3, 1, None, None, None)], schema), table)
    assert {(r.id, r.post_id) for r in got.collect()} == {(5, 3), (7_000_000, 1)}
    assert {f for f in _files(table) if "_bucket=7" in f} == before


def _files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_bursts_and_streaks_survive_restarts_and_late_rows(spark, data_root, scratch, tables):
    folder, run = f"{data_root}/{tables}", f"{scratch}/{uuid.uuid4().hex}"
    for name, stream, sql in (("forum_votes", jobs.spam_bursts_stream, jobs.SPAM_BURSTS_STREAM_SQL),
                              ("player_snapshots", jobs.win_streak_stream, jobs.WIN_STREAK_STREAM_SQL)):
        source = _split_files(f"{folder}/{name}.parquet", f"{run}/{name}", 4, 11)
        stream(spark, source, f"{run}/{name}-t", f"{run}/{name}-c", stop_after_batches=2, max_files_per_trigger=1)
        got = stream(spark, source, f"{run}/{name}-t", f"{run}/{name}-c", max_files_per_trigger=1)
        assert assert_same_rows(got, sql, folder) > 0


def test_streams_without_matching_rows_give_empty_tables(spark, sf001, scratch):
    folder = f"{scratch}/{uuid.uuid4().hex}"
    os.makedirs(folder)
    votes = pq.read_table(f"{sf001}/forum_votes.parquet")
    pq.write_table(votes.filter(pc.equal(votes["VoteTypeId"], 2)), f"{folder}/forum_votes.parquet")
    pq.write_table(pq.read_table(f"{sf001}/player_snapshots.parquet").slice(0, 0), f"{folder}/player_snapshots.parquet")
    for name in ("forum_posts", "forum_users"):
        pq.write_table(pq.read_table(f"{sf001}/{name}.parquet"), f"{folder}/{name}.parquet")
    for run in (jobs.run_spam_posts_stream, jobs.run_snapshot_stream_ingest, jobs.run_spam_bursts_stream, jobs.run_win_streak_stream):
        none = run(spark, folder)
        assert none.count() == 0 and none.dtypes == run(spark, sf001).dtypes
