"""Approximate nearest neighbours by largest inner product, with multiprobe hashing.

Vectors get one more component that makes all of them equally long; then the largest
inner product is the smallest distance.  Each table projects vectors on random
directions from a normal distribution, which is 2-stable: a projected difference is
normal with the distance as its spread.  Projections are cut into intervals of equal
width, and the intervals a vector falls in are its bucket.  Between vectors of equal
length, a neighbour's projection is normal around a share of the query's own.

A query visits buckets in the order of their estimated success: how much likelier a
vector there is a neighbour at the expected distance than any vector is.  Weighted by
the vectors in each bucket, the estimates of all buckets add up to 1, and the query
stops once it has seen ``success`` of them.  The expected distance is measured on a
sample of ``SAMPLE`` vectors.
Candidates of all tables are merged and ranked by their exact inner product.

Groups are visited in a few turns, the likeliest group first, then the next 3, 12, 48 and so on.
After each turn a query's k-th best score so far is the least that later groups have to
offer, so they return few candidates however many groups there are.

Buckets are packed into groups of about ``GROUP_ROWS`` vectors; a larger bucket is
spread over several groups, and its visitors go to each.  All vectors are indexed and
no bucket is capped.

Results: vectors are compared with those of their own length;
those that are null, zero or hold null or non-finite components take no part;
fewer candidates than asked for give fewer rows; ties go to the smaller id; an empty
table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrec.functions.ranking import top_k
from sparkrec.llm.vectors import matrix, usable_vectors
from sparkrec.session import cut_lineage

DIRECTIONS, TABLES = 6, 2
WIDTH = 1.5
OUTER = 3
SAMPLE = 2000
GROUP_ROWS = 4096


def _normal(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.vectorize(erf, otypes=[float])(x / sqrt(2)))


class StableHash:
    """Bucket numbers of vectors, and for queries the probability of every bucket."""

    def __init__(self, length: int, norm: float, distance: float, seed: int):
        rng = np.random.default_rng(seed)
        self.norm, self.distance = norm, distance
        self.directions = rng.standard_normal((TABLES, length + 1, DIRECTIONS))
        self.shift = rng.uniform(0, WIDTH, (TABLES, 1, DIRECTIONS))
        self.powers = (2 * OUTER) ** np.arange(DIRECTIONS)

    def _projected(self, v: np.ndarray, rest: np.ndarray) -> np.ndarray:
        return np.concatenate([v, rest[:, None]], 1) / self.norm @ self.directions + self.shift

    def buckets(self, v: np.ndarray) -> np.ndarray:
        """One row per table: the bucket of each vector; the outermost intervals have no end."""
        rest = np.sqrt(np.maximum(self.norm ** 2 - (v ** 2).sum(1), 0))
        cell = np.clip(np.floor(self._projected(v, rest) / WIDTH), -OUTER, OUTER - 1) + OUTER
        return cell.astype(np.int64) @ self.powers

    def success(self, q: np.ndarray, table: int, buckets: np.ndarray) -> np.ndarray:
        """Per query and bucket, how much likelier a vector there is a neighbour than any vector is."""
        q = q * (self.norm / np.linalg.norm(q, axis=1, keepdims=True))
        at = self._projected(q, np.zeros(len(q)))[table]
        ends = np.concatenate([[-np.inf], np.arange(1 - OUTER, OUTER) * WIDTH, [np.inf]])
        shift = self.shift[table, 0, :, None]
        alike = 1 - self.distance ** 2 / 2
        centre = alike * (at[:, :, None] - shift[None]) + shift
        near = np.diff(_normal((ends - centre) / sqrt(1 - alike ** 2)), axis=2)
        usual = np.diff(_normal(ends - shift), axis=1)
        out = np.ones((len(q), len(buckets)))
        for j, power in enumerate(self.powers):
            out *= (near[:, j] / usual[j])[:, buckets // power % (2 * OUTER)]
        return out


def _expected_distance(sample: np.ndarray, norm: float, k: int) -> float:
    """Typical distance to the k-th neighbour within the sample, for vectors made equally long."""
    q = sample[:200]
    inner = q * (norm / np.linalg.norm(q, axis=1, keepdims=True)) @ sample.T
    inner[np.arange(len(q)), np.arange(len(q))] = -np.inf
    kth = np.sort(inner, axis=1)[:, -min(k, len(sample) - 1)] if len(sample) > 1 else np.zeros(1)
    return min(max(float(np.sqrt(np.maximum(2 - 2 * kth / norm ** 2, 0)).mean()), 0.05), 1.4)


def _nearest(index: pa.Table, queries: pa.Table, length: int, k: int) -> pa.Table:
    """The k best of a group's vectors for each visiting query, among the buckets it visits."""
    out: list[tuple[np.ndarray, ...]] = []
    if index.num_rows and queries.num_rows:
        ids, where, v = index["id"].to_numpy(), index["bucket"].to_numpy(), matrix(index["vector"], length)
        wanted, q, floor = queries["id"].to_numpy(), matrix(queries["vector"], length), queries["floor"].to_numpy()
        _, place = np.unique(where, return_inverse=True)
        number = dict(zip(where.tolist(), place.tolist()))
        for at in range(0, len(q), 256):
            open_ = np.zeros((len(q[at:at + 256]), place.max() + 1), bool)
            for i, visited in enumerate(queries["visits"][at:at + 256].to_pylist()):
                open_[i, [number[b] for b in visited if b in number]] = True
            score = np.where(open_[:, place] & (wanted[at:at + 256, None] != ids), q[at:at + 256] @ v.T, -np.inf)
            kth = np.partition(score, -k, axis=1)[:, -k] if score.shape[1] > k else np.full(len(score), -np.inf)
            kth = np.maximum(kth, floor[at:at + 256])
            a, b = np.nonzero((score >= (kth - 1e-9 * np.abs(kth))[:, None]) & (score > -np.inf))
            exact = np.einsum("ij,ij->i", q[at + a], v[b])
            order = np.lexsort((ids[b], -exact, a))
            a, b, exact = a[order], b[order], exact[order]
            rank = np.arange(len(a)) - np.searchsorted(a, a)
            best = rank < k
            out.append((wanted[at + a[best]], ids[b[best]], exact[best]))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [[], [], []]
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                    ["query_id", "id", "score"])


def _nearest_of_length(good: DataFrame, length: int, k: int, success: float, seed: int) -> DataFrame:
    """``nearest_vectors`` for (id, vector, asks) rows whose vectors all have one length."""
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    norm = sqrt(good.agg(F.max(squares)).first()[0] or 1.0)
    sample = good.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()
    distance = _expected_distance(np.array([r["vector"] for r in sample]), norm, k) if sample else 1.0
    hashes = StableHash(length, norm, distance, seed)

    def bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            both = hashes.buckets(matrix(b["vector"], length)) + np.arange(TABLES)[:, None] * (2 * OUTER) ** DIRECTIONS
            lists = pa.FixedSizeListArray.from_arrays(pa.array(both.T.ravel()), TABLES).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([b["id"], b["vector"], lists], ["id", "vector", "buckets"])

    index = (good.select("id", "vector").mapInArrow(bucket, "id bigint, vector array<double>, buckets array<bigint>")
                 .select("id", "vector", F.explode("buckets").alias("bucket")))
    sizes = {r["bucket"]: r["count"] for r in index.groupBy("bucket").count().collect()}
    numbers = np.array(sorted(sizes), np.int64)
    counts = np.array([sizes[b] for b in numbers.tolist()], np.int64)
    tables = numbers // (2 * OUTER) ** DIRECTIONS
    each = counts.sum() // TABLES  # every table holds every vector, and has groups of its own
    begin = np.cumsum(counts) - counts + tables * (-each % GROUP_ROWS)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Give each vector its group; a large bucket's vectors spread over its groups."""
        for b in batches:
            at = np.searchsorted(numbers, b["bucket"].to_numpy())
            group = (begin[at] + b["spread"].to_numpy() % counts[at]) // GROUP_ROWS
            yield pa.RecordBatch.from_arrays([*b.columns[:3], pa.array(group)], ["id", "vector", "bucket", "group"])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send each query to the groups of the buckets it visits."""
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                b = batch.slice(at, 256)
                q = matrix(b["vector"], length)
                merged: list[dict[int, list]] = [{} for _ in q]
                for t in range(TABLES):
                    own = np.flatnonzero(tables == t)
                    chance = hashes.success(q, t, numbers[own] % (2 * OUTER) ** DIRECTIONS)
                    order = np.argsort(-chance, axis=1)
                    sorted_ = np.take_along_axis(chance * counts[own], order, 1)
                    before = np.cumsum(sorted_, 1) - sorted_
                    for i in range(len(q)):
                        taken = before[i] < success * sorted_[i].sum()
                        for x, hope in zip(own[order[i, taken]].tolist(), sorted_[i, taken].tolist()):
                            over = range(begin[x] // GROUP_ROWS, (begin[x] + counts[x] - 1) // GROUP_ROWS + 1)
                            for g in over:
                                group = merged[i].setdefault(g, [0.0, []])
                                group[0] += hope / len(over)
                                group[1].append(int(numbers[x]))
                sent = [(i, g, (r.bit_length() + 1) // 2, v) for i, groups in enumerate(merged)
                        for r, (g, (_, v)) in enumerate(sorted(groups.items(), key=lambda x: (-x[1][0], x[0])))]
                at_, group_, turn_, visits_ = zip(*sent) if sent else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [b["id"].take(pa.array(at_, pa.int64())), pa.array(group_, pa.int64()), pa.array(turn_, pa.int32()),
                     pa.array(visits_, pa.list_(pa.int64()))], ["id", "group", "turn", "visits"])

    dealt = (index.withColumn("spread", F.xxhash64("id").bitwiseAND(F.lit((1 << 62) - 1)))
                  .mapInArrow(deal, "id bigint, vector array<double>, bucket bigint, group bigint"))
    queries = good.where("asks").select("id", "vector")
    visits = cut_lineage(queries.mapInArrow(visit, "id bigint, group bigint, turn int, visits array<bigint>"))
    best = good.sparkSession.createDataFrame([], "query_id bigint, id bigint, score double, rank int")
    for turn in range((visits.agg(F.max("turn")).first()[0] or 0) + 1):
        floor = best.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("floor"))
        now = (visits.where(F.col("turn") == turn).join(queries, "id").join(floor, "id", "left")
                     .select("id", "vector", "group", "visits", F.coalesce("floor", F.lit(float("-inf"))).alias("floor")))
        found = dealt.groupBy("group").cogroup(now.groupBy("group")).applyInArrow(
            lambda i, q: _nearest(i, q, length, k), "query_id bigint, id bigint, score double")
        both = best.drop("rank").unionByName(found).distinct()
        best = cut_lineage(top_k(both, "query_id", [F.desc("score"), F.col("id")], k))
    return best.select("query_id", "rank", "id", "score")


def nearest_vectors(df: DataFrame, is_query: Column, k: int = 20, success: float = 0.82, id_col: str = "vec_id",
                    vector_col: str = "embedding", seed: int = 5) -> DataFrame:
    """For each row of ``df`` where ``is_query`` holds, its ``k`` nearest other rows found:
    ``query_id``, ``rank`` from 1, the neighbour's id and ``score``, the inner product."""
    rows = df.select(df[id_col].cast("bigint").alias("id"), df[vector_col].alias("vector"), is_query.alias("asks"))
    good, lengths = usable_vectors(rows.where("id is not null"), "vector")
    good = cut_lineage(good)
    found = [_nearest_of_length(good.where(F.size("vector") == n), n, k, success, seed) for n in lengths]
    none = df.sparkSession.createDataFrame([], "query_id bigint, rank int, id bigint, score double")
    return (reduce(DataFrame.unionByName, found) if found else none).withColumnRenamed("id", id_col)
