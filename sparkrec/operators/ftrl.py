"""Wide linear click/label model trained by FTRL-proximal with L1 and L2, as Spark jobs.

Rows carry binary active feature ids.  The optimiser state (z, n) lives in a
table keyed by feature id; weights follow from it in closed form

    w = 0                                          if |z| <= l1
    w = -(z - sign(z) l1) / ((beta + sqrt(n)) / alpha + l2)   otherwise

Each round (one full-batch step) scores every row through an explode, a join to
the weights and a per-row sum, takes per-feature gradients with a grouped sum, and
folds them into the state with a join.  The state is checkpointed between rounds; Spark
picks the joins by the size of the state.  The bias, which every row has, is a number
and no join key; in the table of weights it is feature 0.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import copysign, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrec.session import cut_lineage


def _bias(z: float, n: float, alpha: float, beta: float, l1: float, l2: float) -> float:
    """The same closed form for the bias, whose state is two numbers."""
    return 0.0 if abs(z) <= l1 else -(z - copysign(l1, z)) / ((beta + sqrt(n)) / alpha + l2)


def _weight(alpha: float, beta: float, l1: float, l2: float) -> Column:
    z, n = F.col("z"), F.col("n")
    w = -(z - F.signum(z) * F.lit(l1)) / ((F.lit(beta) + F.sqrt(n)) / F.lit(alpha) + F.lit(l2))
    return F.when(F.abs(z) <= F.lit(l1), F.lit(0.0)).otherwise(w)


@dataclass
class FtrlModel:
    """Fitted weights (feature, w) and, when tracked, the per-round training log loss."""
    weights: DataFrame
    history: list

    def predict(self, rows: DataFrame, key: str, feats: str = "feats") -> DataFrame:
        """(key, probability) for rows with an array of active feature ids."""
        bias = self.weights.where("feature = 0").first()
        long = rows.select(key, F.explode_outer(F.array_distinct(feats)).alias("feature"))
        logit = (long.join(self.weights.where("feature <> 0"), "feature", "left")
                     .groupBy(key).agg((F.sum(F.coalesce("w", F.lit(0.0))) + (bias["w"] if bias else 0.0)).alias("_z")))
        return logit.select(key, (1.0 / (1.0 + F.exp(-F.col("_z")))).alias("probability"))


def fit_ftrl(rows: DataFrame, key: str, label: str = "label", feats: str = "feats", rounds: int = 20,
             alpha: float = 2.0, beta: float = 1.0, l1: float = 1e-3, l2: float = 1e-3,
             track_loss: bool = False) -> FtrlModel:
    """Batch FTRL-proximal for logistic loss over binary features (see module notes).

    With ``track_loss`` the training log loss of every round is recorded."""
    long = (rows.select(key, F.col(label).cast("double").alias("_y"), F.explode_outer(F.array_distinct(feats)).alias("feature"))
                .where("feature is null or feature <> 0").repartition(key).persist())
    n_rows = float(rows.count())
    state = cut_lineage(long.select("feature").where("feature is not null").distinct()
                            .select("feature", F.lit(0.0).alias("z"), F.lit(0.0).alias("n")))
    w_col = _weight(alpha, beta, l1, l2)
    history, z, n = [], 0.0, 0.0
    for _ in range(rounds):
        bias = _bias(z, n, alpha, beta, l1, l2)
        scored = (long.join(state.select("feature", w_col.alias("w")), "feature", "left")
                      .groupBy(key).agg(F.first("_y").alias("_y"), (F.sum(F.coalesce("w", F.lit(0.0))) + bias).alias("_z")))
        p = 1.0 / (1.0 + F.exp(-F.col("_z")))
        loss = -(F.col("_y") * F.log(p + 1e-12) + (1 - F.col("_y")) * F.log(1 - p + 1e-12))
        err = scored.select(key, (p - F.col("_y")).alias("_e"), loss.alias("_l")).persist()
        g, mean_loss = err.agg(F.sum("_e") / n_rows, F.avg("_l")).first()
        grad = (long.join(err.select(key, "_e"), key).where("feature is not null")
                    .groupBy("feature").agg((F.sum("_e") / n_rows).alias("g")))
        upd = state.join(grad, "feature", "left").withColumn("g", F.coalesce("g", F.lit(0.0)))
        sigma = (F.sqrt(F.col("n") + F.col("g") * F.col("g")) - F.sqrt("n")) / F.lit(alpha)
        state = cut_lineage(upd.select("feature", (F.col("z") + F.col("g") - sigma * w_col).alias("z"),
                                       (F.col("n") + F.col("g") * F.col("g")).alias("n")))
        err.unpersist()
        g = g or 0.0
        z, n = z + g - (sqrt(n + g * g) - sqrt(n)) / alpha * bias, n + g * g
        if track_loss:
            history.append(mean_loss)
    long.unpersist()
    own = rows.sparkSession.createDataFrame([(0, _bias(z, n, alpha, beta, l1, l2))], "feature int, w double")
    return FtrlModel(state.select("feature", w_col.alias("w")).union(own), history)
