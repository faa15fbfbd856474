"""Top-k per group and distributed global ranking.

``top_k`` is ``row_number() <= k`` over a window partitioned by the entity.
Spark plans it with a ``WindowGroupLimit`` before the shuffle, so each map task
forwards at most k rows per entity and a hot entity does not flood one task.

``global_rank`` numbers rows 0, 1, 2, ... in a total order, optionally
restarting per group, without an unpartitioned window (which would run in a
single task).  Rows are range-partitioned on the order, sorted inside each
partition, numbered locally, and shifted by the row counts of earlier partitions,
which come from a table with one row per (group, partition).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOW33 = (1 << 33) - 1


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def top_k(df: DataFrame, by: Sequence[str] | str, order: Sequence[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows per ``by`` group in ``order``; add a 1-based rank."""
    by = [by] if isinstance(by, str) else list(by)
    w = Window.partitionBy(*by).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= k))


def global_rank(df: DataFrame, order: Sequence[Column], group_cols: Sequence[str] = (),
                rank_col: str = "rank", base: int = 0,
                num_partitions: int | None = None) -> DataFrame:
    """Add ``rank_col``: base, base+1, ... in ``order`` within each group.

    ``order`` must be a total order (add a unique tie-break column), otherwise
    ties are numbered arbitrarily.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc() for g in group_cols] + [_col(o) for o in order]
    s = (df.repartitionByRange(n, *keys)
           .sortWithinPartitions(*keys)
           .withColumn("_gr_mid", F.monotonically_increasing_id())
           .withColumn("_gr_pid", F.shiftright(F.col("_gr_mid"), 33))
           .withColumn("_gr_lr", F.col("_gr_mid").bitwiseAND(F.lit(_LOW33)))
           .drop("_gr_mid")
           .persist())
    gcols = list(group_cols)
    stats = (s.groupBy(*gcols, "_gr_pid")
              .agg(F.count(F.lit(1)).alias("_gr_n"), F.min("_gr_lr").alias("_gr_lr0")))
    w = Window.partitionBy(*gcols).orderBy("_gr_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_gr_off", F.coalesce(F.sum("_gr_n").over(w), F.lit(0)))
    out = (s.join(stats.drop("_gr_n"), on=[*gcols, "_gr_pid"])
             .withColumn(rank_col, (F.col("_gr_off") + F.col("_gr_lr") - F.col("_gr_lr0")
                                    + F.lit(base)).cast("long"))
             .drop("_gr_pid", "_gr_lr", "_gr_lr0", "_gr_off"))
    return out


def dense_index(df: DataFrame, col: str, order: Sequence[Column] | None = None,
                index_col: str = "idx", base: int = 0) -> DataFrame:
    """Distinct values of ``col`` numbered from ``base`` in ``order`` (default ascending)."""
    values = df.select(col).where(F.col(col).isNotNull()).distinct()
    order = list(order) if order else [F.col(col).asc()]
    return global_rank(values, order, rank_col=index_col, base=base)


def running_sum(df: DataFrame, order: Sequence[Column], values: Sequence[str],
                group_cols: Sequence[str] = (), inclusive: bool = True,
                suffix: str = "_cum", num_partitions: int | None = None) -> DataFrame:
    """Add cumulative sums of ``values`` in ``order`` (within groups), computed
    without an unpartitioned window.

    Rows are range-partitioned on the order; each partition computes local
    cumulative sums, and partition totals (one row per group and partition) give
    the offsets.  ``inclusive=False`` sums strictly earlier rows only.  Rows that
    tie on ``order`` are summed in arbitrary order, so pass a total order.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    gcols = list(group_cols)
    keys = [F.col(g).asc() for g in gcols] + [_col(o) for o in order]
    s = (df.repartitionByRange(n, *keys)
           .withColumn("_rs_pid", F.spark_partition_id())
           .persist())
    frame = (Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    w = Window.partitionBy(*gcols, "_rs_pid").orderBy(*keys).rowsBetween(*frame)
    local = s
    for v in values:
        local = local.withColumn(f"_rs_{v}", F.coalesce(F.sum(v).over(w), F.lit(0)))
    totals = s.groupBy(*gcols, "_rs_pid").agg(*[F.sum(v).alias(f"_rt_{v}") for v in values])
    wo = Window.partitionBy(*gcols).orderBy("_rs_pid").rowsBetween(Window.unboundedPreceding, -1)
    for v in values:
        totals = totals.withColumn(f"_ro_{v}", F.coalesce(F.sum(f"_rt_{v}").over(wo), F.lit(0)))
    totals = totals.select(*gcols, "_rs_pid", *[f"_ro_{v}" for v in values])
    out = local.join(totals, [*gcols, "_rs_pid"])
    for v in values:
        out = out.withColumn(f"{v}{suffix}", F.col(f"_rs_{v}") + F.col(f"_ro_{v}"))
    return out.drop("_rs_pid", *[f"_rs_{v}" for v in values], *[f"_ro_{v}" for v in values])
