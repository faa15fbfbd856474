"""Pairwise similarities over a shared key.

Every similarity here is a sparse product: two users are related through the
items both rated, two items through the users who rated both.  Sums over the
shared keys are added up by blocks of nodes (``node_pairs.compare``), so a best-selling
item or a crawler user costs time but no rows per pair.  With ``k`` a similarity keeps
candidates for each node's ``k`` nearest only, which ``neighbors.nearest_neighbors`` ranks.

``co_pairs`` lists the pairs themselves, one row per shared key, by an equi-join.  A key
with ``n`` rows is split into ``ceil(n / block)`` buckets on the left side, and the right
side is replicated once per bucket, so no task enumerates more than about ``block * n``
pairs and cold keys are not replicated at all.

Pairs with no shared key get no row.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrec.operators.node_pairs import compare

DEFAULT_BLOCK = 2048


def co_pairs(df: DataFrame, key: str, node: str, values: Sequence[str] = (),
             block: int = DEFAULT_BLOCK, half: bool = True) -> DataFrame:
    """Rows (key, a, b, a_<v>..., b_<v>...) for nodes a, b sharing ``key``.

    ``half=True`` keeps a < b only; otherwise all a != b.
    """
    deg = df.groupBy(key).agg(F.count(F.lit(1)).alias("_deg"))
    x = (df.select(key, node, *values).join(deg, key)
           .withColumn("_salts", F.greatest(F.lit(1), F.ceil(F.col("_deg") / F.lit(block))).cast("int")))
    left = x.select(F.col(key), F.col(node).alias("a"),
                    *[F.col(v).alias(f"a_{v}") for v in values],
                    F.pmod(F.xxhash64(F.col(node)), F.col("_salts")).cast("int").alias("_salt"))
    right = x.select(F.col(key), F.col(node).alias("b"),
                     *[F.col(v).alias(f"b_{v}") for v in values],
                     F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)).alias("_salt"))
    cond = (F.col("a") < F.col("b")) if half else (F.col("a") != F.col("b"))
    return left.join(right, [key, "_salt"]).where(cond).drop("_salt")


def _axis(axis: str) -> tuple[str, str]:
    """(node, key): similarity between ``axis`` entities through the other id."""
    if axis == "user":
        return "user_id", "item_id"
    if axis == "item":
        return "item_id", "user_id"
    raise ValueError(f"axis must be 'user' or 'item', not {axis!r}")


def _names(axis: str) -> tuple[str, str]:
    return ("user_id", "other_user_id") if axis == "user" else ("item_id", "other_item_id")


def _compared(ratings: DataFrame, axis: str, value: str | None, powers, score, k: int | None = None,
              shared: str | None = None) -> DataFrame:
    """Similarity of both orientations of every pair; ``shared`` names the number of shared keys."""
    node, key = _axis(axis)
    a, b = _names(axis)
    counted = [F.col("shared").cast("long").alias(shared)] if shared else []
    return compare(ratings, key, node, value, powers, score, k).select(
        F.col("a").alias(a), F.col("b").alias(b), *counted, "similarity")


def cooccurrence_similarity(ratings: DataFrame, axis: str = "item", k: int | None = None) -> DataFrame:
    """support / sqrt(n_a * n_b) for pairs with a shared key."""
    return _compared(ratings, axis, None, [(0, 0)], lambda s, a, b: s[0] / np.sqrt(a.count * b.count), k, "support")


def jaccard_similarity(ratings: DataFrame, axis: str = "user", k: int | None = None) -> DataFrame:
    """shared / (|A| + |B| - shared) over the sets of the other id."""
    return _compared(ratings, axis, None, [(0, 0)], lambda s, a, b: s[0] / (a.count + b.count - s[0]), k, "shared")


def cosine_similarity(ratings: DataFrame, axis: str = "item", k: int | None = None) -> DataFrame:
    """dot over shared keys / (||a|| * ||b||), norms over all of each entity's ratings."""
    return _compared(ratings, axis, "rating", [(0, 0), (1, 1)],
                     lambda s, a, b: s[1] / (np.sqrt(a.squares) * np.sqrt(b.squares)), k)


def _correlation(n, sx, sy, sxx, syy, sxy):
    """Pearson correlation from sums, in [-1, 1]; not a number at zero variance."""
    vx, vy = n * sxx - sx * sx, n * syy - sy * sy
    varies = (vx > 0) & (vy > 0)
    return np.where(varies, np.clip((n * sxy - sx * sy) / np.sqrt(np.where(varies, vx * vy, 1.0)), -1.0, 1.0), np.nan)


def pearson_similarity(ratings: DataFrame, axis: str = "user") -> DataFrame:
    """Sample Pearson correlation over co-rated entries only.

    Null with fewer than two co-rated entries or zero variance on either side.
    """
    return _compared(ratings, axis, "rating", [(0, 0), (1, 0), (0, 1), (2, 0), (0, 2), (1, 1)],
                     lambda s, a, b: np.where(s[0] >= 2, _correlation(*s), np.nan), shared="co_rated")


def dense_correlation(ratings: DataFrame, axis: str = "user") -> DataFrame:
    """Pearson correlation of zero-filled vectors of dimension D.

    D = distinct other ids in ``ratings``.  Only pairs that share at least one
    entry get a row (pairs without overlap have a defined but uninformative
    correlation).  Null at zero variance.
    """
    # D is a single scalar, fetched once when the plan is built
    dim = float(ratings.agg(F.countDistinct(_axis(axis)[1])).first()[0] or 0)
    return _compared(ratings, axis, "rating", [(0, 0), (1, 1)],
                     lambda s, a, b: _correlation(dim, a.total, b.total, a.squares, b.squares, s[1]))


def adjusted_cosine(ratings: DataFrame) -> DataFrame:
    """Item cosine of ratings centred on each user's mean, all sums over co-raters.

    A zero denominator gives 0.
    """
    means = ratings.groupBy("user_id").agg(F.avg("rating").alias("m"))
    centred = (ratings.join(means, "user_id")
                      .select("user_id", "item_id", (F.col("rating") - F.col("m")).alias("c")))

    def cosine(s, a, b):
        norms = np.sqrt(s[1]) * np.sqrt(s[2])
        return np.where(norms == 0, 0.0, s[3] / norms)

    return _compared(centred, "item", "c", [(0, 0), (2, 0), (0, 2), (1, 1)], cosine)


def iif_user_similarity(ratings: DataFrame, k: int | None = None) -> DataFrame:
    """User similarity damped by item popularity.

    s_uv = sum over shared items i of 1/ln(1 + n_i), divided by sqrt(n_u * n_v).
    """
    n_i = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_i"))
    w = ratings.select("user_id", "item_id").join(n_i, "item_id").withColumn(
        "w", F.lit(1.0) / F.log(F.lit(1.0) + F.col("n_i")))
    return _compared(w, "user", "w", [(1, 0)], lambda s, a, b: s[0] / np.sqrt(a.count * b.count), k)


def similarity(ratings: DataFrame, axis: str, metric: str) -> DataFrame:
    """Dispatch by metric name: cooccurrence, jaccard, cosine, pearson, dense, adjusted."""
    if metric == "cooccurrence":
        return cooccurrence_similarity(ratings, axis)
    if metric == "jaccard":
        return jaccard_similarity(ratings, axis)
    if metric == "cosine":
        return cosine_similarity(ratings, axis)
    if metric == "pearson":
        return pearson_similarity(ratings, axis)
    if metric == "dense":
        return dense_correlation(ratings, axis)
    if metric == "adjusted":
        if axis != "item":
            raise ValueError("adjusted cosine is defined between items")
        return adjusted_cosine(ratings)
    raise ValueError(f"unknown metric {metric!r}")

