"""Bandit policies over logged rewards: arm statistics, UCB and Thompson sampling.

State is two numbers per (context, arm): pulls and reward sum.  Selection is a
per-context argmax, computed with ``max_by`` over a struct so ties resolve to
the lowest arm id without a sort.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from sparkrec.functions.hashing import hash_u32


def arm_statistics(rows: DataFrame, arms: list[int] | None = None, contexts: list[int] | None = None,
                   context: str = "context_id", arm: str = "arm_id", reward: str = "reward") -> DataFrame:
    """Pulls, reward sum and mean per (context, arm).

    With ``arms`` and ``contexts`` given, every (context, arm) combination gets a
    row, unplayed ones with zero pulls and a null mean; the arm list is a short
    literal, exploded per context.
    """
    stats = rows.groupBy(context, arm).agg(F.count(F.lit(1)).alias("pulls"),
                                           F.sum(reward).cast("long").alias("reward_sum"))
    if arms is not None and contexts is not None:
        spark = rows.sparkSession
        grid = (spark.createDataFrame([(c,) for c in contexts], f"{context} int")
                     .select(context, F.explode(F.array(*[F.lit(a) for a in arms])).alias(arm)))
        stats = grid.join(stats, [context, arm], "left").fillna({"pulls": 0, "reward_sum": 0})
    mean = F.when(F.col("pulls") > 0, F.col("reward_sum") / F.col("pulls"))
    return stats.select(F.col(context).cast("int"), F.col(arm).cast("int"),
                        F.col("pulls").cast("long"), F.col("reward_sum").cast("long"), mean.alias("mean"))


def ucb_bounds(stats: DataFrame, context: str = "context_id") -> DataFrame:
    """bound = mean + sqrt(2 ln t / pulls), t = pulls in the context + 1; 1 for an unplayed arm."""
    totals = stats.groupBy(context).agg(F.sum("pulls").alias("_t"))
    t = F.col("_t") + F.lit(1)
    bound = F.when(F.col("pulls") > 0,
                   F.col("mean") + F.sqrt(F.lit(2.0) * F.log(t) / F.col("pulls"))).otherwise(F.lit(1.0))
    return stats.join(totals, context).withColumn("bound", bound).drop("_t")


def argmax_arm(scored: DataFrame, score: str, context: str = "context_id", arm: str = "arm_id") -> DataFrame:
    """Per context the arm with the largest score, ties to the lowest arm id."""
    best = F.max_by(F.struct(F.col(arm), F.col(score)), F.struct(F.col(score), -F.col(arm)))
    return (scored.groupBy(context).agg(best.alias("_b"))
                  .select(context, F.col(f"_b.{arm}").alias(arm), F.col(f"_b.{score}").alias(score)))


def ucb_select(stats: DataFrame) -> DataFrame:
    return argmax_arm(ucb_bounds(stats), "bound")


@pandas_udf(DoubleType())
def _beta_draw(seed: pd.Series, a: pd.Series, b: pd.Series) -> pd.Series:
    """One Beta(a, b) draw per row from a generator seeded by the row's hash."""
    out = np.empty(len(seed))
    for j, (s, x, y) in enumerate(zip(seed.to_numpy(), a.to_numpy(), b.to_numpy())):
        out[j] = np.random.default_rng(int(s)).beta(float(x), float(y))
    return pd.Series(out)


def thompson_draws(stats: DataFrame, seed: int = 42, context: str = "context_id",
                   arm: str = "arm_id") -> DataFrame:
    """A reproducible draw from Beta(1 + wins, 1 + pulls - wins) per (context, arm)."""
    s = hash_u32(seed, context, arm)
    a = F.lit(1.0) + F.col("reward_sum")
    b = F.lit(1.0) + F.col("pulls") - F.col("reward_sum")
    return stats.withColumn("draw", _beta_draw(s, a, b))


def thompson_select(stats: DataFrame, seed: int = 42) -> DataFrame:
    return argmax_arm(thompson_draws(stats, seed), "draw")
