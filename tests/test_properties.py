"""Properties of the distributed building blocks, checked against brute force."""

from __future__ import annotations

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from sparkrec.functions.hashing import u01
from sparkrec.functions.ranking import global_rank, running_sum
from sparkrec.operators import encoding, text


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_global_rank_is_partition_independent(spark, parts):
    rnd = random.Random(parts)
    rows = [(rnd.randint(0, 3), rnd.random(), j) for j in range(500)]
    df = spark.createDataFrame(rows, "g int, x double, id int").repartition(parts)
    got = {r["id"]: r["rank"] for r in
           global_rank(df, [F.col("x").asc(), F.col("id").asc()], group_cols=["g"], num_partitions=parts).collect()}
    for g in range(4):
        ordered = sorted((x, i) for gg, x, i in rows if gg == g)
        assert [got[i] for _, i in ordered] == list(range(len(ordered)))


def test_running_sum_matches_prefix_sums(spark):
    rows = [(j % 3, float(j), j % 7) for j in range(300)]
    df = spark.createDataFrame(rows, "g int, x double, v long")
    out = running_sum(df, [F.col("x").asc()], ["v"], group_cols=["g"], inclusive=False, num_partitions=5).collect()
    got = {(r["g"], r["x"]): r["v_cum"] for r in out}
    for g in range(3):
        acc = 0
        for _, x, v in sorted(r for r in rows if r[0] == g):
            assert got[(g, x)] == acc
            acc += v


def test_u01_check_value(spark):
    # first eight hex digits of md5('42|7') read as an integer, over 2^32
    v = spark.range(1).select(u01(42, F.lit(7)).alias("u")).first()["u"]
    assert math.isclose(v, 1994382085 / 2 ** 32, rel_tol=1e-15)


def test_sparse_line_parsing(spark):
    # made-up rows, some deliberately malformed
    lines = [(1, "1 3:0.5 1:1 3:2"), (2, "+1\t7:1.25"), (3, "-1 2:0"), (4, "0 5"), (5, ""),
             (6, "1 x:1"), (7, "2 1:1"), (8, "1"), (9, "0 4:1e-3 0:1")]
    df = spark.createDataFrame(lines, "line_id long, line string")
    good, bad = text.parse_sparse_lines(df)
    got = {r["line_id"]: (r["label"], r["ids"], r["vals"]) for r in good.collect()}
    assert got == {1: (1, [3, 1, 3], [0.5, 1.0, 2.0]), 2: (1, [7], [1.25]), 3: (0, [2], [0.0])}
    reasons = {r["line_id"]: r["reason"] for r in bad.collect()}
    assert reasons == {4: "malformed_token", 5: "blank_line", 6: "malformed_token", 7: "bad_label",
                       8: "no_features", 9: "malformed_token"}


def test_decimal_format(spark):
    vals = [0.5, 1.0, 0.0, 0.1234567, 2.25, 0.0000004]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = [r[0] for r in df.select(encoding.format_decimal("v")).collect()]
    assert got == ["0.5", "1", "0", "0.123457", "2.25", "0"]


def test_bucketize_edges(spark):
    df = spark.createDataFrame([(a,) for a in (None, 0, 17, 18, 24, 25, 64, 65, 90)], "age int")
    got = [r[0] for r in df.select(encoding.bucketize("age", [18, 25, 30, 35, 40, 45, 50, 55, 60, 65])).collect()]
    assert got == [None, 0, 0, 1, 1, 2, 9, 10, 10]
