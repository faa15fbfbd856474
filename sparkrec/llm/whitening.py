"""Whitening of vectors: uncorrelated components, each with variance 1.

Vectors are put on a grid of whole numbers, ``floor(scale * c) + offset``, so equal vectors
can be grouped and sums are exact.  Each distinct vector is kept once with the number of its
copies, which weighs it in the mean and in the covariance (or 1, with ``count_copies=False``).
The covariance is summed from centred vectors, so a mean far from zero costs no precision;
only it and the sums, whose size depends on the vectors' length alone, reach the driver,
where its eigenvectors are taken.  Each distinct vector is whitened once and joined back to
its rows; a vector with very many copies is split over several tasks there.

Results: rows whose vector is null, empty or holds a null, NaN or infinite entry are left out;
vectors of different lengths are whitened apart; grid values are held within 64 bits;
``deviation`` is null where it does not fit in 64 bits; components without variance are left
out, so one row, or copies of one vector, give empty ``whitened``; repeated rows and ids
all stay; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrec.operators.joins import salted_join
from sparkrec.session import cut_lineage

#: Variances below this share of the largest are rounding errors.
NO_VARIANCE = 1e-11

RESULT = "n bigint, deviation bigint, whitened array<double>, explained array<double>, identity_error double"


def _rows(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def _from_mean(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """n * x - sums, exactly; Python's integers take over where 64 bits could overflow."""
    if max(map(abs, sums)) + n * max(-int(x.min()), int(x.max())) < 2 ** 62:
        return n * x - np.array(sums, np.int64)
    return n * x.astype(object) - np.array(sums, object)


def _exact_sums(distinct: DataFrame, length: int) -> tuple[int, list[int]]:
    """Total weight, and the weighted sum of every dimension."""
    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((3, length), np.int64)
        for b in batches:
            x, w = _rows(b["x"], length), b["weight"].to_numpy()
            total += np.stack([w @ (x >> 32), w @ (x & 0xFFFFFFFF), np.full(length, w.sum())])
        yield pa.RecordBatch.from_arrays([pa.array(range(length), pa.int32()), *map(pa.array, total)], ["i", "high", "low", "n"])

    exact = lambda c: F.sum(F.col(c).cast("decimal(38,0)")).alias(c)
    rows = (distinct.mapInArrow(part, "i int, high bigint, low bigint, n bigint")
                    .groupBy("i").agg(exact("high"), exact("low"), exact("n")).orderBy("i").collect())
    return int(rows[0]["n"]), [(int(r["high"]) << 32) + int(r["low"]) for r in rows]


def _covariance(table: DataFrame, column: str, length: int, n: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Weighted covariance of ``column`` with divisor ``n``: one matrix product per batch."""
    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((length, length))
        for b in batches:
            y = centred(_rows(b[column], length))
            total += (y * b["weight"].to_numpy()[:, None]).T @ y
        yield pa.RecordBatch.from_arrays([pa.array(range(length), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], ["i", "row"])

    sums = F.array(*[F.sum(F.col("row")[j]) for j in range(length)]).alias("row")
    rows = table.select(column, "weight").mapInArrow(part, "i int, row array<double>").groupBy("i").agg(sums).orderBy("i").collect()
    return np.array([r["row"] for r in rows]) / n


def _whiten(distinct: DataFrame, length: int, components: int) -> DataFrame:
    """``a``, ``b`` and the result columns for distinct vectors of one length."""
    n, sums = _exact_sums(distinct, length)
    v = _covariance(distinct, "x", length, n, lambda x: _from_mean(x, n, sums).astype(float) / n)
    variance, directions = np.linalg.eigh(v)
    order = np.argsort(-variance)[:components]
    order = order[variance[order] > NO_VARIANCE * max(variance.max(), 0.0)]
    explained = variance[order] / max(np.trace(v), 1e-300)
    project = directions[:, order] / np.sqrt(variance[order])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if not len(b):
                continue
            d = _from_mean(_rows(b["x"], length), n, sums)
            if d.dtype == object or float(np.abs(d).max()) ** 2 * length >= 2 ** 62:
                deviation = [s if s < 2 ** 63 else None for s in (d.astype(object) ** 2).sum(1)]
            else:
                deviation = (d * d).sum(1)
            white = (d.astype(float) / n) @ project
            yield pa.RecordBatch.from_arrays(
                [b["a"], b["b"], b["weight"], pa.array(deviation, pa.int64()), pa.array(list(white), pa.list_(pa.float64()))],
                ["a", "b", "weight", "deviation", "whitened"])

    done = cut_lineage(distinct.mapInArrow(apply, "a bigint, b bigint, weight bigint, deviation bigint, whitened array<double>"))
    error, k = 0.0, len(order)
    if k:
        totals = done.agg(*[F.sum(F.col("whitened")[j] * F.col("weight")) for j in range(k)]).first()
        mean = np.array(totals) / n
        error = float(np.abs(_covariance(done, "whitened", k, n, lambda y: y - mean) - np.eye(k)).max())
    return done.select("a", "b", F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
                       F.lit(explained.tolist()).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))


def whiten_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 32,
                   scale: float = 64.0, offset: int = 1_000_000, count_copies: bool = True) -> DataFrame:
    """``id_col`` with ``n`` (weight of all vectors), ``deviation`` (exact squared distance of n times
    the vector from the sum of all), ``whitened`` (largest variance first), ``explained`` (share of
    the variance, for each component) and ``identity_error`` (how far the covariance of the result is from the identity)."""
    v = df[f"`{vector_col}`"]
    finite = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    limit = 2.0 ** 62
    on_grid = lambda c: F.floor(F.greatest(F.lit(-limit), F.least(F.lit(limit), c.cast("double") * scale))) + offset
    rows = df.where((F.size(v) > 0) & finite).select(df[f"`{id_col}`"].alias("_id"), F.transform(v, on_grid).alias("x"))
    keyed = rows.withColumn("a", F.xxhash64("x")).withColumn("b", F.xxhash64(F.lit("b"), "x"))
    distinct = cut_lineage(keyed.groupBy("a", "b", "x").agg((F.count(F.lit(1)) if count_copies else F.lit(1).cast("bigint")).alias("weight")))
    lengths = [r["n"] for r in distinct.select(F.size("x").alias("n")).distinct().orderBy("n").collect()]
    white = df.sparkSession.createDataFrame([], f"a bigint, b bigint, {RESULT}")
    for k, length in enumerate(lengths):
        part = _whiten(distinct.where(F.size("x") == length), length, min(components, length))
        white = white.union(part) if k else part
    joined = salted_join(keyed.select("_id", "a", "b"), white, ["a", "b"], "_id", how="left")
    return joined.select(F.col("_id").alias(id_col), *[c for c in white.columns if c not in ("a", "b")])
