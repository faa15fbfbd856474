"""Similarities by blocks of nodes against a plain loop over all pairs."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from sparkrec.operators import  similarity
from sparkrec.operators.node_pairs import compare


@pytest.fixture(scope="module")
def rated():
    """Made-up ratings: item 0 has nearly all users, the others few."""
    rng = random.Random(5)
    return [(u, i, rng.randint(0, 9)) for u in range(90) for i in range(60) if rng.random() < (0.9 if i == 0 else 0.06)]


@pytest.mark.parametrize("blocks", [1, 4])
@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_all_pairs_equal_a_plain_loop(spark, rated, blocks, kind):
    rows = spark.createDataFrame(rated, "user_id bigint, item_id bigint, rating int").withColumn("user_id", F.col("user_id").cast(kind))
    got = compare(rows, "item_id", "user_id", "rating", [(0, 0), (1, 1), (2, 0)], lambda s, a, b: s[1] + s[2] / a.total + b.squares, blocks=blocks)
    by_user = {}
    for u, i, r in rated:
        by_user.setdefault(u, {})[i] = r
    want = {}
    for a, x in by_user.items():
        for b, y in by_user.items():
            both = x.keys() & y.keys()
            if a < b and both:
                want[a, b] = len(both), sum(x[i] * y[i] for i in both) + sum(x[i] ** 2 for i in both) / max(sum(x.values()), 1e-300) + sum(v * v for v in y.values())
    found = {(int(r["a"]), int(r["b"])): (r["shared"], r["similarity"]) for r in got.collect()}
    assert len(found) == 2 * len(want)
    assert all(found[p][0] == found[p[::-1]][0] == n for p, (n, _) in want.items())
    if blocks == 1:  # here every pair is scored in its own order
        assert all(math.isclose(found[p][1], s, rel_tol=1e-9) for p, (_, s) in want.items() if sum(by_user[p[0]].values()))


def test_a_popular_item_makes_no_row_per_pair_of_users(spark):
    """1,500 users of one item are 2,248,500 pairs; only the nearest two of each user leave the step."""
    rows = spark.range(1500).select(F.col("id").alias("user_id"), F.lit(1).alias("item_id"), F.lit(1).alias("rating"))
    near = similarity.jaccard_similarity(rows.coalesce(1), "user", 2)
    assert near.count() == 3000
    assert {r["other_user_id"] for r in near.where("user_id > 1").collect()} == {0, 1}
