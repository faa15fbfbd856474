"""Similarities of all pairs of nodes that share a key, by blocks of nodes.

Users share items, items share users.  A key that many nodes have makes a pair of every
two of them, so a table of (key, a, b) rows grows with the square of the most popular
key.  ``compare`` never builds it: nodes are dealt to blocks, every two blocks meet in
one group, and the sums over shared keys are added up there, a few nodes against the other
block at a time.  Only ratings are shuffled, and either finished pairs or each node's best
``k`` leave a group.

``best_matches`` does the same between nodes of two kinds, such as users and items that
have terms in common.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from math import ceil, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from sparkrec.functions.rounding import QUANT
from sparkrec.session import cut_lineage

BLOCK_ROWS = 2_000_000
SMALL_BLOCK_ROWS = 2_000
#: Pairs of nodes whose sums are held at once, and shared keys that are added up at once.
CELLS = 1 << 18
SHARED = 1 << 21
#: Nodes that a node of the other kind is matched with at once.
MATCHED_NODES = 1 << 16
#: Keys that more than this share of all pairs have in common are multiplied as a dense matrix.
DENSE, DENSE_KEYS = 0.01, 64


class Totals(NamedTuple):
    """Per node, over all its keys: how many, the sum of their values and of the squares."""

    count: np.ndarray
    total: np.ndarray
    squares: np.ndarray

    def at(self, where) -> Totals:
        return Totals(*(c[where] for c in self))


class Nodes:
    """The rows of one block, in order of nodes and in order of keys."""

    def __init__(self, key: np.ndarray, node: np.ndarray, value: np.ndarray, keys: int):
        self.ids, at = np.unique(node, return_inverse=True)
        self.totals = Totals(*(np.bincount(at, w, len(self.ids)) for w in (np.ones(len(at)), value, value * value)))
        order = np.argsort(at, kind="stable")
        self.node, self.key, self.value = at[order], key[order], value[order]
        self.first = np.searchsorted(self.node, np.arange(len(self.ids) + 1))
        order = np.argsort(key, kind="stable")
        self.key_node, self.key_value = at[order], value[order]
        self.key_rows = np.bincount(key, minlength=keys)
        self.key_first = np.cumsum(self.key_rows) - self.key_rows


def _dense(row: np.ndarray, column: np.ndarray, value: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    return np.bincount(row * shape[1] + column, value, shape[0] * shape[1]).reshape(shape)


def shared_sums(a: Nodes, b: Nodes, powers: Sequence[tuple[int, int]],
                cells: int = CELLS) -> Iterator[tuple[int, int, list[np.ndarray]]]:
    """For nodes ``start`` to ``end`` of ``a`` and all of ``b``: the sums over shared keys of
    value_a ** p * value_b ** q, one matrix for each (p, q) of ``powers``."""
    wide = len(b.ids)
    common = (a.key_rows / len(a.ids)) * (b.key_rows / wide)
    dense = np.argsort(-common, kind="stable")[:DENSE_KEYS]
    dense = dense[common[dense] > DENSE]
    place = np.full(len(common), -1)
    place[dense] = np.arange(len(dense))
    column = np.repeat(place, b.key_rows)
    held = column >= 0
    right = {q: _dense(column[held], b.key_node[held], b.key_value[held] ** q, (len(dense), wide)) for _, q in powers}
    times = np.where(place[a.key] < 0, b.key_rows[a.key], 0)
    before = np.concatenate([[0], np.cumsum(times)])[a.first]
    start = 0
    while start < len(a.ids):
        end = int(np.searchsorted(before, before[start] + SHARED, side="right")) - 1
        end = min(max(end, start + 1), start + max(1, cells // wide), len(a.ids))
        rows = slice(a.first[start], a.first[end])
        node, key, value, n = a.node[rows] - start, a.key[rows], a.value[rows], times[rows]
        at = np.arange(n.sum()) + np.repeat(b.key_first[key] - (np.cumsum(n) - n), n)
        cell = np.repeat(node * wide, n) + b.key_node[at]
        held = place[key] >= 0
        sums = []
        for p, q in powers:
            weight = np.repeat(value ** p, n) * b.key_value[at] ** q if p or q else None
            found = np.bincount(cell, weight, (end - start) * wide).reshape(end - start, wide)
            if len(dense):
                found = found + _dense(node[held], place[key[held]], value[held] ** p, (end - start, len(dense))) @ right[q]
            sums.append(found)
        yield start, end, sums
        start = end


def _best(score: np.ndarray, k: int) -> np.ndarray:
    """Flat places of each row's ``k`` highest scores in units of 1e-9, ties to the smaller column;
    -inf is no pair, and scores that are not numbers come last."""
    n, wide = score.shape
    parts = wide // 16
    least = np.full((n, 1), -np.inf)
    if parts > k:
        # k parts of a row hold a score of at least this, so lower ones are not among the k best
        highest = np.fmax.reduce(score[:, :parts * 16].reshape(n, 16, parts), axis=1)
        highest = np.where(np.isnan(highest), -np.inf, highest)
        least = np.partition(highest, parts - k, axis=1)[:, parts - k, None] - 2 / QUANT
    at = np.flatnonzero((score >= least) & (score > -np.inf) | np.isnan(score) & (least == -np.inf))
    row, found = at // wide, score.ravel()[at]
    units = np.floor(np.where(np.isnan(found), -np.inf, found) * QUANT + 0.5)
    order = np.lexsort((at, -units, row))
    at, row = at[order], row[order]
    return at[np.arange(len(at)) - np.searchsorted(row, row) < k]


def compare(rows: DataFrame, key: str, node: str, value: str | None, powers: Sequence[tuple[int, int]],
            score: Callable[[list[np.ndarray], Totals, Totals], np.ndarray], k: int | None = None,
            blocks: int | None = None) -> DataFrame:
    """Rows (a, b, shared, similarity) for every two different nodes with a common ``key``, both ways round.

    ``score`` gets the sums of ``powers`` (see ``shared_sums``) and the totals of both nodes, and must
    be the same for (a, b) and (b, a).  The first sum must be above 0 for every pair with a common key, and is returned as ``shared``.
    With ``k``, a node keeps at least its ``k`` best pairs (by units of 1e-9, then the smaller b)
    and at most ``k`` from each block; take the best of those.
    """
    given = F.lit(1.0) if value is None else F.col(value).cast("double")
    rows = cut_lineage(rows.select(F.col(key).alias("key"), F.col(node).alias("node"), given.alias("value")).dropna())
    if blocks is None:
        n, tasks = rows.count(), rows.sparkSession.sparkContext.defaultParallelism
        blocks = max(1, ceil(n / BLOCK_ROWS), min(ceil(sqrt(16 * tasks)), n // SMALL_BLOCK_ROWS))
    own, other = F.pmod(F.xxhash64("node"), F.lit(blocks)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    met = rows.withColumn("block", own).withColumn("_other", other).select(
        (F.least("block", "_other") * blocks + F.greatest("block", "_other")).alias("met"), "block", "key", "node", "value")
    id_type = rows.schema["node"].dataType
    schema = StructType([StructField("a", id_type), StructField("b", id_type),
                         StructField("shared", DoubleType()), StructField("similarity", DoubleType())])

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t = pa.Table.from_batches(list(batches))
        first, second = divmod(t["met"][0].as_py(), blocks)
        block, ids, name, held = (t[c].to_numpy() for c in ("block", "key", "node", "value"))
        kind = t.schema.field("node").type
        keys, at = np.unique(ids, return_inverse=True)
        sides = [Nodes(at[block == x], name[block == x], held[block == x], len(keys)) for x in (first, second)]
        if not all(len(s.ids) for s in sides):
            return

        def found(a: Nodes, b: Nodes, i, j, shared, similarity) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(a.ids[i], kind), pa.array(b.ids[j], kind), pa.array(shared, pa.float64()),
                 pa.array(similarity, pa.float64(), from_pandas=True)], ["a", "b", "shared", "similarity"])

        for a, b in [sides, sides[::-1]][:1 if k is None or first == second else 2]:
            for start, end, sums in shared_sums(a, b, powers):
                if first == second:
                    sums[0][np.arange(end - start), np.arange(start, end)] = 0
                with np.errstate(divide="ignore", invalid="ignore"):
                    if k is None:
                        at = np.flatnonzero(sums[0] > 0)
                    else:
                        every = score(sums, Totals(*(c[start:end, None] for c in a.totals)), b.totals)
                        at = _best(np.where(sums[0] > 0, every, -np.inf), k)
                    i, j = np.divmod(at, len(b.ids))
                    sums = [s.ravel()[at] for s in sums]
                    similarity = score(sums, a.totals.at(i + start), b.totals.at(j))
                yield found(a, b, i + start, j, sums[0], similarity)
                if k is None and first != second:
                    yield found(b, a, j, i + start, sums[0], similarity)

    return met.repartition(blocks * (blocks + 1) // 2, "met").groupBy("met").applyInArrow(pairs, schema)


def best_matches(left: DataFrame, right: DataFrame, k: int, powers: Sequence[tuple[int, int]],
                 score: Callable[[list[np.ndarray]], np.ndarray], without: DataFrame | None = None,
                 block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Rows (a, b, score) with at least the ``k`` best ``b`` of every ``a``, and at most ``k`` from each block of ``b``.

    ``left`` has the columns (a, key, value) and ``right`` (b, key, value), in this order and under any name.
    ``score`` gets the sums of ``powers`` over common keys (see ``shared_sums``).  Nodes without a common key do
    not match, nor do the pairs (a, b) in ``without``.  Best is by units of 1e-9, then the smaller b.
    """
    a, b = left.columns[0], right.columns[0]
    left, right = (cut_lineage(side.toDF(node, "key", "value").withColumn("value", F.col("value").cast("double")).dropna())
                   for side, node in ((left, "node"), (right, "other")))
    n, tasks = left.count(), left.sparkSession.sparkContext.defaultParallelism
    size = right.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("other").alias("nodes")).first()
    blocks = max(1, ceil(size["rows"] / block_rows), ceil(size["nodes"] / MATCHED_NODES))
    lots = max(1, ceil(n / block_rows), min(ceil(4 * tasks / blocks), n // SMALL_BLOCK_ROWS))
    part = lambda c, of: F.pmod(F.xxhash64(c), F.lit(of)).cast("int")
    every = lambda of: F.explode(F.sequence(F.lit(0), F.lit(of - 1)))
    rows = (left.withColumn("lot", part("node", lots)).withColumn("block", every(blocks))
                .unionByName(right.withColumn("block", part("other", blocks)).withColumn("lot", every(lots)), allowMissingColumns=True))
    if without is not None:
        pairs = without.select(F.col(a).alias("node"), F.col(b).alias("other")).dropna()
        rows = rows.unionByName(pairs.withColumn("lot", part("node", lots)).withColumn("block", part("other", blocks)),
                                allowMissingColumns=True)
    rows = rows.select((F.col("lot") * blocks + F.col("block")).alias("met"), "node", "other", "key", "value")
    schema = StructType([StructField(a, left.schema["node"].dataType), StructField(b, right.schema["other"].dataType),
                         StructField("score", DoubleType())])

    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t = pa.Table.from_batches(list(batches))
        t = t.set_column(t.schema.get_field_index("key"), "key", t["key"].combine_chunks().dictionary_encode().indices)
        keys = (pc.max(t["key"]).as_py() or 0) + 1
        mine, theirs = t.filter(pc.is_null(t["other"])), t.filter(pc.is_null(t["node"]))
        barred = t.filter(pc.is_null(t["key"]))
        if not len(mine) or not len(theirs):
            return
        x = Nodes(*(mine[c].to_numpy() for c in ("key", "node", "value")), keys)
        y = Nodes(theirs["key"].to_numpy(), theirs["other"].to_numpy(), theirs["value"].to_numpy(), keys)
        row, column = np.searchsorted(x.ids, barred["node"].to_numpy()), np.searchsorted(y.ids, barred["other"].to_numpy())
        known = ((x.ids[np.minimum(row, len(x.ids) - 1)] == barred["node"].to_numpy())
                 & (y.ids[np.minimum(column, len(y.ids) - 1)] == barred["other"].to_numpy()))
        row, column = row[known], column[known]
        # sums of values above 0 show by themselves which nodes have a common key
        counted = [] if (x.value > 0).all() and (y.value > 0).all() else [(0, 0)]
        for start, end, sums in shared_sums(x, y, [*powers, *counted], 4 * CELLS):
            with np.errstate(divide="ignore", invalid="ignore"):
                found = np.where(sums[-1] > 0, score(sums), -np.inf)
            here = (row >= start) & (row < end)
            found[row[here] - start, column[here]] = -np.inf
            at = _best(found, k)
            i, j = np.divmod(at, len(y.ids))
            yield pa.RecordBatch.from_arrays([pa.array(x.ids[i + start], t.schema.field("node").type),
                                              pa.array(y.ids[j], t.schema.field("other").type),
                                              pa.array(found.ravel()[at])], [a, b, "score"])

    return rows.repartition(lots * blocks, "met").groupBy("met").applyInArrow(matches, schema)
