"""Hand-worked cases: untagged items, late stream rows, hot keys, exact negatives, odd values."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from sparkrec.operators import cleaning, ratings
from sparkrec.operators.joins import salted_join
from sparkrec.operators.text import parse_sparse_lines
from sparkrec.streaming import arm_statistics, rating_upsert


def test_stream_counts_rows_sixty_days_late(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for day, rating in (("2024-05-20", 8.0), ("2024-03-20", 3.0)):
        row = spark.sql(f"select 1L user_id, 2L item_id, {rating}D rating, timestamp '{day}' ts, timestamp '{day}' ingest_ts, 'web' source")
        row.write.mode("append").parquet(f"{base}/in")
        rating_upsert.start_rating_upsert(spark, f"{base}/in", f"{base}/table", f"{base}/state").awaitTermination()
    got = rating_upsert.read_current(spark, f"{base}/table").collect()
    assert [(r.rating, r.updates, str(r.first_ts)[:10]) for r in got] == [(8.0, 2, "2024-03-20")]


def test_stored_ratings_are_replaced_by_key(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    row = lambda u, r: spark.sql(f"select {u}L user_id, 7L item_id, {r}D rating, timestamp '2024-03-01' ts, 1L updates, timestamp '2024-03-01' first_ts")
    rating_upsert.merge_ratings(base, row(1, 5.0).union(row(2, 6.0)), 0)
    for _ in range(2):  # the second time stands for a batch replayed after a failure
        rating_upsert.merge_ratings(base, row(1, 9.0).union(row(3, 1.0)), 1)
    got = rating_upsert.read_current(spark, base)
    assert sorted((r.user_id, r.rating) for r in got.collect()) == [(1, 9.0), (2, 6.0), (3, 1.0)]
    assert rating_upsert.read_current(spark, f"{base}/none").collect() == []


def test_stream_counts_an_event_once_however_late_it_comes_again(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for hour in (1, 2):
        spark.sql(f"select 5L event_id, timestamp '2024-03-01' ts, timestamp '2024-03-01 0{hour}:00:00' arrival_ts, 1 context_id, 2 arm_id, 1 reward"
                  ).write.mode("append").parquet(f"{base}/in")
        arm_statistics.start_arm_statistics(spark, f"{base}/in", f"{base}/stats", f"{base}/choice", f"{base}/state").awaitTermination()
    assert [(r.pulls, r.reward_sum) for r in arm_statistics.read_latest(spark, f"{base}/stats").collect()] == [(1, 1)]


def test_active_users_come_before_popular_items(spark):
    rated = {(u, i) for u in range(12) for i in range(20) if (u * i) % 5 < 3 and i < 4 + u}
    df = spark.createDataFrame([(u, i, 1.0) for u, i in sorted(rated)], "user_id long, item_id long, rating double")
    active = {u for u in range(12) if sum(x == u for x, _ in rated) >= 7}
    left = {(u, i) for u, i in rated if u in active}
    want = {(u, i) for u, i in left if sum(x == i for _, x in left) >= 5}
    assert want and want != left != rated
    assert {(r.user_id, r.item_id) for r in ratings.filter_activity(df, 7, 5).collect()} == want


def test_join_with_a_key_hot_on_both_sides(spark):
    a = spark.range(60).select((F.col("id") % 50 == 0).alias("k"), F.col("id").alias("x"))
    b = spark.range(40).select((F.col("id") % 30 == 0).alias("k"), F.col("id").alias("y"))
    want = sorted(map(tuple, a.join(b, "k").select("k", "x", "y").collect()))
    for block in (1, 7, 1000):
        assert sorted(map(tuple, salted_join(a, b, "k", "x", block).select("k", "x", "y").collect())) == want


def test_odd_values(spark):
    row = spark.sql("select 'x' s, '12' n, timestamp '2024-03-01 17:05:09' t, 14102123L p")
    got = row.select(cleaning.null_invalid("s", 0, 99), cleaning.null_invalid("n", 0, 99), cleaning.hour_of_day("t"), cleaning.hour_of_day("p"))
    assert tuple(got.first()) == (None, "12", 17, 23)
    lines = spark.createDataFrame([(1, "1 99999999999999999999:1"), (2, "1 5:1")], "line_id long, line string")
    good, bad = parse_sparse_lines(lines)
    assert [r.line_id for r in good.collect()] == [2] and [r.reason for r in bad.collect()] == ["malformed_token"]
