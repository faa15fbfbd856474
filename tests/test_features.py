"""Feature, split and rating-table operators on small made-up frames."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sparkrec.operators import encoding, ratings, text
from sparkrec.plans import ctr_jobs


def _ratings(spark):
    t0 = dt.datetime(2024, 3, 1)
    rows = [(1, 10, 4.0, t0), (1, 11, 5.0, t0 + dt.timedelta(hours=1)), (1, 12, 3.0, t0 + dt.timedelta(hours=2)),
            (2, 10, 2.0, t0), (2, 10, 4.0, t0 + dt.timedelta(hours=5)), (3, 12, 1.0, t0)]
    return spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts timestamp")


def test_rating_matrix_long_and_pivot(spark):
    r = _ratings(spark)
    long = {(x["user_id"], x["item_id"]): x["rating"] for x in ratings.rating_matrix(r).collect()}
    assert long[(2, 10)] == 3.0 and len(long) == 5
    wide = {x["user_id"]: x for x in ratings.rating_matrix(r, items=[10, 12], fill=0.0).collect()}
    assert wide[3]["10"] == 0.0 and wide[3]["12"] == 1.0 and wide[2]["10"] == 3.0


def test_interaction_lists_blocks_keep_order(spark):
    got = ratings.interaction_lists(_ratings(spark), block=2).where("user_id = 1").orderBy("block").collect()
    assert [list(x["ids"]) for x in got] == [[10, 11], [12]]
    assert [list(x["ratings"]) for x in got] == [[4.0, 5.0], [3.0]]


def test_split_fields_local_ids(spark):
    df = spark.createDataFrame([([0, 3, 5, 9], [1.0, 0.5, 2.0, 4.0])], "feat_ids array<long>, feat_vals array<double>")
    row = encoding.split_fields(df, [0, 4, 8, 10]).first()
    assert list(row["field0_ids"]) == [0, 3] and list(row["field1_ids"]) == [1] and list(row["field2_ids"]) == [1]
    assert list(row["field2_vals"]) == [4.0]


def test_truncate_and_session_lengths(spark):
    df = spark.createDataFrame([([1, 2, 3], [1], []), ([4, 5], None, [7, 8])], "a array<int>, s1 array<int>, s2 array<int>")
    (cut,) = encoding.truncate_features(df.select("a"), ["a"])
    assert sorted(len(x["a"]) for x in cut.collect()) == [2, 2]
    got = sorted((x["n_sessions"], list(x["session_lengths"]))
                 for x in encoding.session_lengths(df, ["s1", "s2"], 3).collect())
    assert got == [(1, [1, 0, 0]), (1, [2, 0, 0])]


def test_embedding_pool_mean_and_concat(spark):
    df = spark.createDataFrame([(1, [5, 6, 99], [1.0, 2.0, 1.0])], "k long, ids array<long>, vals array<double>")
    table = spark.createDataFrame([(5, [1.0, 0.0]), (6, [0.0, 1.0])], "id long, vector array<double>")
    mean = encoding.embedding_pool(df, "k", "ids", table, "vals", mode="mean", dim=2).first()["pooled"]
    assert list(mean) == [0.5, 1.0]
    cat = encoding.embedding_pool(df, "k", "ids", table, "vals", mode="concat").first()["pooled"]
    assert list(cat) == [1.0, 0.0, 0.0, 2.0]


def test_one_hot_drops_unseen(spark):
    train = spark.createDataFrame([("a",), ("b",), ("a",)], "c string")
    model = encoding.one_hot(train, ["c"])
    test = spark.createDataFrame([("b",), ("z",)], "c string")
    vecs = {x["c"]: x["c_vec"] for x in model.transform(test).collect()}
    assert vecs["b"].size == 2 and vecs["b"][1] == 1.0 and vecs["z"].numNonzeros() == 0


def test_bag_of_tokens_pools_unknowns(spark):
    # made-up text with one character missing from the vocabulary
    df = spark.createDataFrame([(1, "aab?")], "k long, s string")
    vocab = spark.createDataFrame([("a", 2), ("b", 3)], "token string, token_id int")
    got = {x["token_id"]: x["count"] for x in text.bag_of_tokens(df, "k", "s", vocab).collect()}
    assert got == {2: 2, 3: 1, 1: 1}


def test_enrich_and_select(spark):
    r = _ratings(spark)
    users = spark.createDataFrame([(1, "F"), (2, "M")], "user_id long, gender string")
    items = spark.createDataFrame([(10, "x"), (11, "y"), (12, "z")], "item_id long, title string")
    e = ratings.enrich_interactions(r, users, items)
    assert e.count() == 5
    sel = ratings.select_features(e, {"label": ["rating"], "categorical": ["gender", "title"]}, drop=["title"])
    assert sel.columns == ["rating", "gender"]
    assert e.where(F.col("user_id") == 3).count() == 0


def test_filter_candidates_and_recommend_predicted(spark):
    r = spark.createDataFrame([(u, i, 5.0) for u in range(12) for i in (1, 2) if not (u == 0 and i == 2)] +
                              [(0, 3, 4.0)], "user_id long, item_id long, rating double")
    cands = spark.createDataFrame([(0, 1), (0, 2), (0, 3), (5, 3)], "user_id long, item_id long")
    kept = {(x["user_id"], x["item_id"]) for x in ratings.filter_candidates(cands, r).collect()}
    assert kept == {(0, 2)}
    assert {(x["user_id"], x["item_id"]) for x in ratings.filter_candidates(cands, r, rules=("rated",)).collect()} \
        == {(0, 2), (5, 3)}

    def predictor(rt):
        return cands.withColumn("prediction", F.col("item_id").cast("double"))

    top = ratings.recommend_predicted(r, predictor, n=1).collect()
    assert [(x["user_id"], x["item_id"], x["rank"]) for x in top] == [(0, 2, 1)]


def test_distinct_values_across_frames(spark):
    a = spark.createDataFrame([("x", 1), ("y", 1)], "c string, d int")
    b = spark.createDataFrame([("y", 2), (None, 3)], "c string, d int")
    got = {(x["column"], x["value"]) for x in ratings.distinct_values([a, b], ["c", "d"]).collect()}
    assert got == {("c", "x"), ("c", "y"), ("d", "1"), ("d", "2"), ("d", "3")}


def test_every_training_shard_is_written_by_a_task_of_its_own(spark, sf0001, tmp_path):
    ctr_jobs.training_shards_export(spark, sf0001, out_dir=str(tmp_path / "out"))
    for split in ("train", "validation"):
        files = list((tmp_path / "out" / split).glob("shard=*/part-*"))
        assert len(files) == len({f.parent for f in files}) == 10
        assert len({f.name.split("-")[1] for f in files}) == 10


def test_impressions_get_their_feature_ids_without_a_shuffle(spark, monkeypatch):
    value = lambda j: F.when(F.col("id") % 7 == j % 7, None).when(F.col("id") % 11 == 0, "").otherwise(
        F.concat(F.lit("v"), F.floor(F.sqrt(F.col("id") * (j + 1))).cast("string")))
    imps = spark.range(300).select(F.col("id").alias("imp_id"), (F.col("id") % 3 == 0).cast("int").alias("label"),
                                   *[F.when(F.col("id") % 5 != 0, F.col("id") % (j + 2)).alias(c) for j, c in enumerate(ctr_jobs.COUNTERS)],
                                   *[value(j).alias(c) for j, c in enumerate(ctr_jobs.CATEGORIES)]).persist()
    encoder = ctr_jobs.ImpressionEncoder.fit(imps, cutoff=9)
    sent = encoder.transform(imps)
    assert "hashpartitioning(imp_id" not in sent._jdf.queryExecution().executedPlan().toString()
    rows = {r["imp_id"]: r for r in sent.collect()}
    monkeypatch.setattr(ctr_jobs, "SENT_VALUES", 0)
    assert len(rows) == 300 and rows == {r["imp_id"]: r for r in encoder.transform(imps).collect()}
    kept = {(r["field_index"], r["value"]): r["feature_id"] for r in encoder.vocab.collect()}
    assert kept and all(rows[r["imp_id"]]["field_slots"][3] == (kept.get((3, r["c4"]), 0) if r["c4"] else encoder.sizes.get(3, 0) + 1)
                        for r in imps.collect())


def test_decimals_of_unusual_numbers(spark):
    given = [0.5, 1.0, 100.0, 0.0, -0.0, -1e-7, 1e-6, 0.1234565, 2.5e-7, 1e15, 1e40, float("nan"), float("inf"), None]
    texts = [r[0] for r in spark.createDataFrame([(v,) for v in given], "v double").select(encoding.format_decimal("v")).collect()]
    assert texts == ["0.5", "1", "100", "0", "0", "0", "0.000001", "0.123457", "0", "1000000000000000",
                     "1" + "0" * 40, "NaN", "Infinity", "null"]
