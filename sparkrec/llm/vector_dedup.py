"""Near-duplicate vectors: links between vectors with a cosine of at least ``min_cosine``.

Random hyperplanes cut space; the sides a vector lies on make its signature.  Vectors
that share a signature in one of several tables are compared, in double precision.
With the default 12 planes and 14 tables, a pair exactly at cosine 0.98 meets with
probability 0.9997 and closer pairs more surely.

A signature that many vectors share is cut into chunks, and each pair of chunks is a
piece of work of its own.  Pieces return counts and a spanning forest of the links they
found, never the links themselves, so the output grows with the vectors.  Equal
vectors are compared once and counted as often as they occur.

Results: only vectors of one length with the same non-null group link; vectors that are null, zero or
hold null or non-finite components link with nothing and are their own component; a
null id takes no part and gets no component; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from sparkrec.llm.components import connected_components
from sparkrec.llm.vectors import matrix, scaled, usable_vectors
from sparkrec.session import cut_lineage

PLANES, TABLES = 12, 14
CHUNK = 1024
ROWS_PER_TASK = 40_000


def _signatures(df: DataFrame, length: int, seed: int) -> DataFrame:
    """Add ``sides``: the signature in every table."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = np.random.default_rng(seed).standard_normal((length, TABLES * PLANES))
        for b in batches:
            side = (scaled(matrix(b["vector"], length)) @ planes > 0).reshape(-1, TABLES, PLANES)
            codes = (side @ (1 << np.arange(PLANES))).astype(np.int32)
            sides = pa.FixedSizeListArray.from_arrays(pa.array(codes.ravel()), TABLES).cast(pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*b.columns, sides], [*b.schema.names, "sides"])

    return df.mapInArrow(sign, StructType([*df.schema, StructField("sides", ArrayType(IntegerType()))]))


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the pairs ``a``, ``b`` of 0..n-1 connect, at most one per vector."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new][label]
        if (new == label).all():
            break
        label = new
    linked = np.flatnonzero(label != np.arange(n))
    return linked, label[linked]


def _compare(table: pa.Table, length: int, min_cosine: float) -> pa.Table:
    """Links among rows that share a cell: a count per vector and a forest."""
    cell = np.lexsort(tuple(table[c].to_numpy() for c in ("high", "low", "side", "label", "part")))
    table = table.take(pa.array(cell))
    key = np.stack([table[c].to_numpy() for c in ("part", "label", "side", "low", "high")])
    ids, copies, chunk = (table[c].to_numpy() for c in ("id", "copies", "chunk"))
    v = scaled(matrix(table["vector"], length))
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    sides = table["sides"].combine_chunks().flatten().to_numpy().reshape(-1, TABLES)
    run = np.concatenate([[True], (key[:, 1:] != key[:, :-1]).any(0)])
    last = np.append(np.flatnonzero(run)[1:], len(ids))[np.cumsum(run) - 1]
    links = np.zeros(len(ids), np.int64)
    pairs_a, pairs_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    rows, step = np.arange(len(ids)), 1
    while len(rows := rows[rows + step < last[rows]]):
        a, b = rows, rows + step
        own = (key[3, a] == key[4, a]) | (chunk[a] != chunk[b])
        a, b = a[own], b[own]
        near = np.einsum("ij,ij->i", unit[a], unit[b]) >= min_cosine
        a, b = a[near], b[near]
        met = (sides[a] == sides[b]).argmax(1) == key[0, a]
        pairs_a.append(a)
        pairs_b.append(b)
        np.add.at(links, a[met], copies[b[met]])
        np.add.at(links, b[met], copies[a[met]])
        step += 1
    child, root = _forest(np.concatenate(pairs_a), np.concatenate(pairs_b), len(ids))
    some = np.flatnonzero(links)
    return pa.table({"a": np.concatenate([ids[some], ids[child]]), "b": np.concatenate([ids[some], ids[root]]),
                     "links": np.concatenate([links[some], np.zeros(len(child), np.int64)])})


def _linked(good: DataFrame, length: int, min_cosine: float, seed: int) -> DataFrame:
    """For every distinct vector of one length and group: links and component of each of its copies."""
    same = good.withColumn("label", F.xxhash64("label")).groupBy("label", "vector").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    distinct = cut_lineage(_signatures(same.withColumnRenamed("first", "id"), length, seed))
    cells = distinct.select("*", F.posexplode("sides").alias("part", "side"))
    full = (cells.groupBy("part", "label", "side").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                 .select("part", "label", "side", F.ceil(F.col("n") / CHUNK).cast("int").alias("chunks")))
    chunk = F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int")
    work = (cells.join(full, ["part", "label", "side"]).withColumn("chunk", chunk)
                 .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
                 .withColumn("low", F.least("chunk", "with")).withColumn("high", F.greatest("chunk", "with"))
                 .drop("chunks", "with"))
    tasks = max(int(good.sparkSession.conf.get("spark.sql.shuffle.partitions")), ceil(distinct.count() * TABLES / ROWS_PER_TASK))
    task = F.pmod(F.xxhash64("part", "label", "side", "low", "high"), F.lit(tasks))
    found = cut_lineage(work.withColumn("task", task).groupBy("task").applyInArrow(
        lambda t: _compare(t, length, min_cosine), "a bigint, b bigint, links bigint"))
    parts = connected_components(found.where("a <> b"))
    counts = found.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    return (distinct.select("label", "vector", F.col("id").alias("first"), "copies")
                    .join(counts, "first", "left").join(parts.withColumnRenamed("node", "first"), "first", "left")
                    .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                            F.coalesce("component", "first").alias("component_id")))


def link_near_vectors(df: DataFrame, min_cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                      group_col: str = "label", seed: int = 11) -> DataFrame:
    """One row per vector: id, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest id reachable over links) and ``kept`` (is it that smallest one)."""
    rows = df.select(df[id_col].cast("bigint").alias("id"), df[vector_col].alias("vector"), df[group_col].alias("label"))
    good, lengths = usable_vectors(rows.where("id is not null and label is not null"), "vector")
    good = cut_lineage(good) if len(lengths) > 1 else good
    linked = [_linked(good.where(F.size("vector") == n), n, min_cosine, seed) for n in lengths]
    none = df.sparkSession.createDataFrame([], "label bigint, vector array<double>, n_links bigint, component_id bigint")
    classes = reduce(DataFrame.unionByName, linked) if linked else none
    key = rows.select("id", F.xxhash64("label").alias("label"), F.col("vector").cast("array<double>").alias("vector"),
                      F.col("label").isNotNull().alias("grouped"))
    out = key.join(classes.withColumn("grouped", F.lit(True)), ["label", "vector", "grouped"], "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return out.select(F.col("id").alias(id_col), F.when(F.col("id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
                      component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(False)).alias("kept"))
