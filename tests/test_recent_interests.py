"""Profiles of recent interests: what stays, what expires, and what a repeated batch does."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from sparkrec.streaming import recent_interests, versions


def rated(spark, *rows):
    """Rating events from (user, item, time, rating); each arrives when it was given."""
    df = spark.createDataFrame(rows, "user_id long, item_id long, ts string, rating double")
    return df.withColumn("ts", F.to_timestamp("ts")).withColumn("ingest_ts", F.col("ts")).withColumn("source", F.lit("web"))


def profiles(spark, table):
    return {(r.user_id, r.days, r.term): r.weight for r in recent_interests.read_profiles(spark, table).collect()}


def test_old_ratings_leave_the_profiles_of_quiet_users(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    terms = spark.createDataFrame([(1, "noir"), (1, "crime"), (2, "crime"), (3, "space")], "item_id long, term string")

    def arrive(*rows):
        rated(spark, *rows).write.mode("append").parquet(f"{base}/in")
        recent_interests.start_recent_interests(spark, f"{base}/in", terms, f"{base}/table", f"{base}/state").awaitTermination()
        return profiles(spark, f"{base}/table")

    first = arrive((1, 1, "2024-03-01 12:00:00", 8.0), (1, 2, "2024-03-03 13:00:00", 0.0), (1, 3, "2024-03-03 13:00:00", None))
    week = {(1, 7, "crime"): 1.0, (1, 7, "noir"): 0.5}
    assert first == week | {(1, 1, "crime"): 1.0, (1, 3, "crime"): 1.0, (1, 3, "noir"): 0.5}
    # exactly one day after user 1's last rating, that rating is no longer of the last day
    assert arrive((2, 3, "2024-03-04 13:00:00", 5.0)) == week | {(1, 3, "crime"): 1.0} | {(2, d, "space"): 1.0 for d in (1, 3, 7)}
    # a late, older version of a rating does not replace the current one, and a late rating still counts
    late = arrive((2, 3, "2024-03-01 00:00:00", 1.0), (2, 2, "2024-03-01 06:00:00", 1.0))
    assert late == week | {(1, 3, "crime"): 1.0, (2, 7, "crime"): 1.0} | {(2, d, "space"): 1.0 for d in (1, 3, 7)}
    assert arrive((2, 3, "2024-05-01 00:00:00", 5.0)) == {(2, d, "space"): 1.0 for d in (1, 3, 7)}


def test_repeated_batches_and_versions_cut_short(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    terms = spark.createDataFrame([(1, "noir"), (2, "crime")], "item_id long, term string")
    batch = rated(spark, (1, 1, "2024-03-01 12:00:00", 8.0))
    # files of a batch that failed before it was complete
    batch.select("user_id", "item_id", "ts", "ingest_ts", "rating").write.parquet(f"{base}/ratings/batch-0-cut-short")
    assert profiles(spark, base) == {}
    for _ in range(2):
        recent_interests.merge_batch(batch, 0, terms, base)
        assert profiles(spark, base) == {(1, d, "noir"): 1.0 for d in (1, 3, 7)}
    assert versions.is_stored(spark, f"{base}/ratings", 0) and not versions.is_stored(spark, f"{base}/ratings", 1)
    recent_interests.merge_batch(batch.limit(0), 1, terms, base)
    assert len(profiles(spark, base)) == 3
