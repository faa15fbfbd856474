"""Skew-tolerant equi-join.

A handful of keys can hold a large share of the rows of either side.  ``salted_join``
counts the rows per key on both sides and cuts a key with more than ``block`` rows on a
side into ``ceil(count / block)`` parts there.  Every part of one side meets every part
of the other, so a task sees at most about ``block`` rows of each side per key.  Keys
below the limit are not replicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _parts(df: DataFrame, keys: list[str], block: int, name: str) -> DataFrame:
    parts = F.ceil(F.count(F.lit(1)) / F.lit(block)).cast("int")
    return df.groupBy(*keys).agg(parts.alias(name)).where(F.col(name) > 1)


def salted_join(big: DataFrame, other: DataFrame, key: str | Sequence[str],
                spread: str | Sequence[str], block: int = 4096, how: str = "inner") -> DataFrame:
    """``big`` joined to ``other`` on ``key``; ``spread`` names columns of ``big`` that vary within a key.

    For other than inner joins only ``big`` is cut, so unmatched rows appear once.
    """
    keys = [key] if isinstance(key, str) else list(key)
    spread = [spread] if isinstance(spread, str) else list(spread)
    hot = _parts(big, keys, block, "_sj_b")
    if how == "inner":
        hot = hot.join(_parts(other, keys, block, "_sj_o"), keys, "full")
    else:
        hot = hot.withColumn("_sj_o", F.lit(1))
    n_big, n_other = (F.coalesce(F.col(c), F.lit(1)) for c in ("_sj_b", "_sj_o"))
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    own = [F.col(c) for c in other.columns if c not in keys]
    b = (big.join(hot, keys, "left").withColumn("_sj_x", F.pmod(F.xxhash64(*spread), n_big).cast("int"))
            .withColumn("_sj_y", every(n_other)).drop("_sj_b", "_sj_o"))
    o = (other.join(hot, keys, "left").withColumn("_sj_y", F.pmod(F.xxhash64(*own), n_other).cast("int"))
              .withColumn("_sj_x", every(n_big)).drop("_sj_b", "_sj_o"))
    return b.join(o, [*keys, "_sj_x", "_sj_y"], how).drop("_sj_x", "_sj_y")
