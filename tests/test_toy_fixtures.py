"""Operators on small hand-made inputs with independently computed expected values."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from sparkrec.operators import similarity


def _long(spark, rows, as_string=False):
    schema = ("user_id string, item_id string, rating double" if as_string
              else "user_id long, item_id long, rating double")
    return spark.createDataFrame(rows, schema)


def _matrix(spark, text):
    """Rows are users 1.., columns items 1..; 0 and '-' are left out."""
    rows = []
    for u, line in enumerate(text.strip().splitlines(), start=1):
        for i, v in enumerate(line.split(), start=1):
            if v not in ("0", "-"):
                rows.append((u, i, float(v)))
    return _long(spark, rows)


PURCHASES = """
1 0 1 1 0
1 0 0 1 1
1 0 1 0 0
0 1 0 1 1
1 1 1 0 1
"""
FIVE_STAR = """
5 3 4 4 -
3 1 2 3 3
4 3 4 3 5
3 3 1 5 4
1 5 5 2 1
"""
TEN_POINT = """
3 7 4 9 9 7
7 0 5 3 8 8
7 5 5 0 8 4
5 6 8 5 9 8
5 8 8 8 10 9
7 7 0 4 7 8
"""


def _sims(df, a, b, src):
    return {r[b]: r["similarity"] for r in df.where(F.col(a) == src).collect()}


def test_jaccard_purchases(spark):
    r = _matrix(spark, PURCHASES)
    users = _sims(similarity.jaccard_similarity(r, "user"), "user_id", "other_user_id", 1)
    assert [round(users[v], 4) for v in (2, 3, 4, 5)] == [0.5, 0.6667, 0.2, 0.4]
    items = _sims(similarity.jaccard_similarity(r, "item"), "item_id", "other_item_id", 1)
    assert [round(items[v], 4) for v in (2, 3, 4, 5)] == [0.2, 0.75, 0.4, 0.4]


def test_pearson_five_star(spark):
    r = _matrix(spark, FIVE_STAR)
    users = _sims(similarity.pearson_similarity(r, "user"), "user_id", "other_user_id", 1)
    assert [round(users[v], 4) for v in (2, 3, 4, 5)] == [0.8528, 0.7071, 0.0, -0.7921]
    items = _sims(similarity.pearson_similarity(r, "item"), "item_id", "other_item_id", 1)
    assert [round(items[v], 4) for v in (2, 3, 4, 5)] == [-0.4767, -0.1231, 0.5322, 0.9695]


def test_cosine_and_dense_ten_point(spark):
    r = _matrix(spark, TEN_POINT)
    cos = _sims(similarity.cosine_similarity(r, "user"), "user_id", "other_user_id", 1)
    assert [round(cos[v], 4) for v in range(2, 7)] == [0.7993, 0.7792, 0.9346, 0.9739, 0.8846]
    dense = _sims(similarity.dense_correlation(r, "user"), "user_id", "other_user_id", 1)
    assert [round(dense[v], 4) for v in range(2, 7)] == [-0.1374, -0.3574, 0.2082, 0.7619, 0.2774]


def test_similarities_are_symmetric(spark):
    r = _matrix(spark, FIVE_STAR)
    for df, a, b in [(similarity.cosine_similarity(r, "item"), "item_id", "other_item_id"),
                     (similarity.adjusted_cosine(r), "item_id", "other_item_id"),
                     (similarity.pearson_similarity(r, "user"), "user_id", "other_user_id")]:
        rows = {(x[a], x[b]): x["similarity"] for x in df.collect()}
        for (p, q), s in rows.items():
            other = rows[(q, p)]
            assert (s is None and other is None) or math.isclose(s, other, rel_tol=1e-12, abs_tol=1e-12)


@pytest.mark.parametrize("block", [1, 2, 1000])
def test_salting_does_not_change_pairs(spark, block):
    r = _matrix(spark, TEN_POINT)
    base = similarity.co_pairs(r.select("user_id", "item_id"), "user_id", "item_id", block=1000)
    salted = similarity.co_pairs(r.select("user_id", "item_id"), "user_id", "item_id", block=block)
    assert sorted(base.collect()) == sorted(salted.collect())
