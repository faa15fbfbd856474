"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrec.session import cut_lineage


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node in a link.

    Each pass gives a node the smallest label among its neighbours and then that label's
    own label, which halves the distance to the smallest node.  Passes end when no label
    changes.  Labels and links stay distributed tables; each pass is checkpointed.
    An empty table gives an empty table; null ends and links to oneself are ignored.
    """
    both = links.select(F.col(a).alias("node"), F.col(b).alias("other"))
    both = both.union(both.select("other", "node")).where("node <> other").distinct()
    both = cut_lineage(both)
    label = cut_lineage(both.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("component")))
    while True:
        near = (both.join(label.select(F.col("node").alias("other"), F.col("component").alias("near")), "other")
                    .groupBy("node").agg(F.min("near").alias("near")))
        lower = label.join(near, "node").select("node", F.least("component", "near").alias("lower"),
                                                F.col("component").alias("was"))
        jump = label.select(F.col("node").alias("lower"), F.col("component").alias("jump"))
        step = cut_lineage(lower.join(jump, "lower", "left")
                                .select("node", F.least("lower", "jump").alias("component"), "was"))
        label = step.select("node", "component")
        if step.where("component <> was").isEmpty():
            return label
