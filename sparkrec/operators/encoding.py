"""Feature encoders: vocabularies, scaling, dictionaries, hashing, buckets, sparse rows.

Encoders are fitted once and keep their state as a table (vocabularies,
dictionaries) or as a handful of numbers (scaling statistics), then apply to
any split.  Wide tables are unpivoted to (row, field, value) so that all fields
are counted in one aggregation instead of one job per column; per-field id
blocks come from the distributed global rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrec.functions.ranking import global_rank, running_sum
from sparkrec.operators.joins import salted_join


def unpivot(df: DataFrame, id_cols: Sequence[str], cols: Sequence[str], value_type: str = "string",
            field_col: str = "field", value_col: str = "value", with_index: bool = False) -> DataFrame:
    """Long form: one row per (id..., field, value), fields in the given order."""
    structs = [F.struct(F.lit(c).alias("f"), F.lit(j).alias("fi"), F.col(c).cast(value_type).alias("v"))
               for j, c in enumerate(cols)]
    out = df.select(*id_cols, F.explode(F.array(*structs)).alias("_kv"))
    sel = [*id_cols, F.col("_kv.f").alias(field_col), F.col("_kv.v").alias(value_col)]
    if with_index:
        sel.append(F.col("_kv.fi").alias("field_index"))
    return out.select(*sel)


def present(col) -> Column:
    """A categorical value is present when non-null and non-empty."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (c != F.lit(""))


# ---------------------------------------------------------------- vocabularies

def value_counts_long(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(field, field_index, value, count) over present values of every column."""
    long = unpivot(df, [], cols, with_index=True).where(present("value"))
    return long.groupBy("field", "field_index", "value").agg(F.count(F.lit(1)).alias("count"))


def frequency_vocab(df: DataFrame, cols: Sequence[str], cutoff: int = 150) -> DataFrame:
    """Per field, values with count >= cutoff get ids 1, 2, ... by (count desc,
    value asc); anything else maps to 0 (not listed)."""
    counts = value_counts_long(df, cols).where(F.col("count") >= cutoff)
    ranked = global_rank(counts, [F.col("count").desc(), F.col("value").asc()],
                         group_cols=["field_index"], rank_col="feature_id", base=1)
    return ranked.select("field", "value", F.col("feature_id").cast("int"), "count", "field_index")


def rare_bucket_vocab(df: DataFrame, cols: Sequence[str], min_count: int = 10) -> DataFrame:
    """Field-aware vocabulary with one global id space.

    Field after field in column order: values with count >= min_count get
    consecutive ids in ascending value order, then one rare id for the field,
    shared by all its values seen fewer than min_count times.
    """
    counts = value_counts_long(df, cols)
    freq = counts.where(F.col("count") >= min_count)
    ranked = global_rank(freq, [F.col("field_index").asc(), F.col("value").asc()], rank_col="_g")
    per_field = {r["field_index"]: r["n"] for r in
                 freq.groupBy("field_index").agg(F.count(F.lit(1)).alias("n")).collect()}
    # rare id of field f = (frequent values of fields <= f) + (rare ids of earlier fields)
    rare_ids, cum = {}, 0
    for j in range(len(cols)):
        cum += per_field.get(j, 0)
        rare_ids[j] = cum + j
    rare_map = F.create_map(*[x for j in range(len(cols)) for x in (F.lit(j), F.lit(rare_ids[j]))])
    frequent = ranked.select("field", "value", (F.col("_g") + F.col("field_index")).cast("int").alias("feature_id"),
                             "count", F.lit(False).alias("rare"))
    rare = counts.where(F.col("count") < min_count).select(
        "field", "value", F.element_at(rare_map, F.col("field_index")).cast("int").alias("feature_id"),
        "count", F.lit(True).alias("rare"))
    return frequent.unionByName(rare)


def index_first_seen(df: DataFrame, col: str, order: str, index_col: str = "idx") -> DataFrame:
    """Dense ids in order of first appearance (smallest ``order``), ties to the smaller value."""
    first = df.groupBy(col).agg(F.min(order).alias("_first"))
    return global_rank(first, [F.col("_first").asc(), F.col(col).asc()], rank_col=index_col).drop("_first")


def fixed_vocab(col, values: Sequence[str]) -> Column:
    """Position of the value in a supplied list; null (activates nothing) when absent."""
    m = F.create_map(*[x for j, v in enumerate(values) for x in (F.lit(v), F.lit(j))])
    return F.element_at(m, F.col(col) if isinstance(col, str) else col)


# ---------------------------------------------------------------- numeric scaling

def minmax_stats(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple]:
    """(min, max) of each column over non-null values, from one aggregate."""
    row = df.agg(*[x for c in cols for x in (F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max"))]).first()
    return {c: (row[f"{c}_min"], row[f"{c}_max"]) for c in cols}


def minmax_scaled(col: str, lo, hi, scale: int | None = 4, constant_value: float = 1.0) -> Column:
    """(x - min) / (max - min), rounded half to even; a constant column gives ``constant_value``."""
    x = F.col(col)
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    if hi == lo:
        v = F.when(x.isNotNull(), F.lit(constant_value))
    else:
        v = (x - F.lit(lo)) / F.lit(float(hi - lo))
    return F.bround(v, scale) if scale is not None else v


def approx_caps(df: DataFrame, cols: Sequence[str], q: float = 0.95, accuracy: int = 10000) -> DataFrame:
    """(field, n, min, max, cap): exact n/min/max and an approximate q-quantile
    whose rank error is below n / accuracy."""
    long = unpivot(df, [], cols, value_type="long", with_index=True).where(F.col("value").isNotNull())
    agg = long.groupBy("field", "field_index").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("min"), F.max("value").alias("max"),
        F.percentile_approx("value", q, accuracy).alias("cap"))
    fields = df.sparkSession.createDataFrame([(c, j) for j, c in enumerate(cols)], "field string, field_index int")
    return fields.join(agg, ["field", "field_index"], "left").select(
        "field", "field_index", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.col("min").cast("long"), F.col("max").cast("long"), F.col("cap").cast("long"))


def nearest_rank_quantiles(df: DataFrame, cols: Sequence[str], q: float = 0.95) -> DataFrame:
    """(field, n, min, cap): exact nearest-rank q-quantile of each column, the
    value at rank ceil(q * n) among the sorted non-null values.

    Computed from a value histogram and a distributed running count, so no task
    sorts a whole column.
    """
    long = unpivot(df, [], cols, value_type="double", with_index=True).where(F.col("value").isNotNull())
    hist = long.groupBy("field_index", "value").agg(F.count(F.lit(1)).alias("c"))
    cum = running_sum(hist, [F.col("value").asc()], ["c"], group_cols=["field_index"])
    tot = hist.groupBy("field_index").agg(F.sum("c").alias("n"), F.min("value").alias("min"))
    j = cum.join(tot, "field_index").where(F.col("c_cum") >= F.ceil(F.col("n") * F.lit(q)))
    cap = j.groupBy("field_index").agg(F.min("value").alias("cap"))
    return tot.join(cap, "field_index")


def clipped_scaled(col: str, lo, cap, null_value: float = 0.0) -> Column:
    """(min(x, cap) - min) / (cap - min); null gives ``null_value``; zero range gives 0."""
    x = F.col(col).cast("double")
    if lo is None or cap is None or cap == lo:
        return F.when(x.isNull(), F.lit(null_value)).otherwise(F.lit(0.0))
    v = (F.least(x, F.lit(float(cap))) - F.lit(float(lo))) / F.lit(float(cap - lo))
    return F.when(x.isNull(), F.lit(null_value)).otherwise(v)


def standard_stats(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple]:
    """(mean, population standard deviation) of each column."""
    row = df.agg(*[x for c in cols for x in (F.avg(c).alias(f"{c}_m"), F.stddev_pop(c).alias(f"{c}_s"))]).first()
    return {c: (row[f"{c}_m"], row[f"{c}_s"]) for c in cols}


def standard_scaled(col: str, mean, std) -> Column:
    """(x - mean) / std; zero deviation gives 0."""
    x = F.col(col).cast("double")
    if std is None or std == 0:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(float(mean))) / F.lit(float(std))


def bucketize(col, boundaries: Sequence[float]) -> Column:
    """Left-closed bins with open ends: bucket k holds boundary_k <= x < boundary_k+1."""
    x = F.col(col) if isinstance(col, str) else col
    total = F.lit(0)
    for b in boundaries:
        total = total + F.when(x >= F.lit(b), 1).otherwise(0)
    return F.when(x.isNotNull(), total.cast("int"))


# ---------------------------------------------------------------- hashing

def hash_feature(cols: Sequence[str], buckets: int = 1000, seed: int = 0) -> Column:
    """Bucket of a value or a conjunction of values: hash of the length-prefixed
    strings, so ('ab', 'c') and ('a', 'bc') differ."""
    parts = []
    for c in cols:
        v = F.coalesce(F.col(c).cast("string"), F.lit(""))
        parts.append(F.concat(F.length(v).cast("string"), F.lit(":"), v))
    return F.pmod(F.xxhash64(F.lit(seed), F.concat_ws("|", *parts)), F.lit(buckets)).cast("int")


# ---------------------------------------------------------------- dictionaries

def feature_dictionary(df: DataFrame, fields: Sequence[tuple[str, str]]) -> DataFrame:
    """One id space: one id per numeric field, one per distinct value of a
    categorical field (ascending), contiguous per field in the given order.

    ``fields`` lists (column, 'numeric' | 'categorical').  Returns (field, value,
    feature_id); value is null for numeric fields.
    """
    cats = [c for c, kind in fields if kind == "categorical"]
    spark = df.sparkSession
    if cats:
        long = unpivot(df, [], cats, with_index=False).where(F.col("value").isNotNull()).distinct()
        order = {c: j for j, (c, _) in enumerate(fields)}
        omap = F.create_map(*[x for c in cats for x in (F.lit(c), F.lit(order[c]))])
        long = long.withColumn("_fo", F.element_at(omap, F.col("field")))
        sizes = {r["field"]: r["n"] for r in long.groupBy("field").agg(F.count(F.lit(1)).alias("n")).collect()}
    else:
        sizes = {}
    # id offset of each field = sizes of all earlier fields
    offsets, cum = {}, 0
    for c, kind in fields:
        offsets[c] = cum
        cum += 1 if kind == "numeric" else sizes.get(c, 0)
    nums = spark.createDataFrame([(c, None, offsets[c]) for c, k in fields if k == "numeric"],
                                 "field string, value string, feature_id int")
    if not cats:
        return nums
    ranked = global_rank(long, [F.col("_fo").asc(), F.col("value").asc()], rank_col="_g")
    # global rank counts categorical values of earlier fields; add the numeric ids before each field
    nbefore = {c: sum(1 for c2, k2 in fields[: order[c]] if k2 == "numeric") for c in cats}
    nb_map = F.create_map(*[x for c in cats for x in (F.lit(c), F.lit(nbefore[c]))])
    catdf = ranked.select("field", "value",
                          (F.col("_g") + F.element_at(nb_map, F.col("field"))).cast("int").alias("feature_id"))
    return nums.unionByName(catdf)


# ---------------------------------------------------------------- sparse rows

def dictionary_rows(df: DataFrame, key: str, fields: Sequence[tuple[str, str]], dictionary: DataFrame) -> DataFrame:
    """``key``, ``feat_ids`` and ``feat_vals``: each row's features by a ``feature_dictionary``.

    A numeric field gives its id and number, a categorical one the id of its value and 1.
    Null fields and values that the dictionary lacks have no entry."""
    parts = [F.struct(F.lit(c).alias("field"), (F.lit("") if kind == "numeric" else F.col(c)).alias("value"),
                      (F.col(c) if kind == "numeric" else F.lit(1)).cast("double").alias("number")) for c, kind in fields]
    long = df.select(key, F.explode(F.array(*parts)).alias("_f")).select(key, "_f.*").where(F.col("number").isNotNull())
    ids = dictionary.select("field", F.coalesce("value", F.lit("")).alias("value"), "feature_id")
    found = salted_join(long, ids, ["field", "value"], key)
    rows = found.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("feature_id", "number"))).alias("_f"))
    return rows.select(key, F.col("_f.feature_id").alias("feat_ids"), F.col("_f.number").alias("feat_vals"))


def format_decimal(col, decimals: int = 6) -> Column:
    """Fixed decimals with trailing zeros and a trailing dot removed: 0.500000 -> 0.5, 1.000000 -> 1."""
    c = F.col(col) if isinstance(col, str) else col
    s = F.format_string(f"%.{decimals}f", c)
    s = F.regexp_replace(s, r"(\.[0-9]*?)0+$", "$1")
    s = F.regexp_replace(s, r"\.$", "")
    s = F.when(s == "-0", F.lit("0")).otherwise(s)
    if not 1 <= decimals <= 6:
        return s
    # decimal numbers give the same text much faster; the rest (null, not a number, very large) is formatted as above
    exact = c.try_cast(f"decimal(38,{decimals})").cast("string")
    return F.coalesce(F.rtrim(F.rtrim(exact, F.lit("0")), F.lit(".")), s)


def sparse_triplets(df: DataFrame, row: str, ids: str = "feat_ids", vals: str = "feat_vals") -> DataFrame:
    """Sparse rows to (row, column, value) triplets."""
    return df.select(row, F.inline(F.arrays_zip(F.col(ids).alias("column"), F.col(vals).alias("value"))))


def from_triplets(df: DataFrame, row: str, column: str = "column", value: str = "value") -> DataFrame:
    """(row, column, value) triplets back to sorted id and value arrays per row."""
    agg = df.groupBy(row).agg(F.sort_array(F.collect_list(F.struct(column, value))).alias("_t"))
    return agg.select(row, F.col(f"_t.{column}").alias("feat_ids"), F.col(f"_t.{value}").alias("feat_vals"))


def pad_sequence(col, max_len: int, pad=0, elem_type: str = "int") -> Column:
    """First ``max_len`` elements, right-padded with ``pad`` to exactly max_len."""
    c = F.col(col) if isinstance(col, str) else col
    head = F.slice(c, 1, max_len).cast(f"array<{elem_type}>")
    fill = F.array_repeat(F.lit(pad).cast(elem_type), F.lit(max_len) - F.size(head))
    return F.concat(head, fill)


def one_hot(train: DataFrame, cols: Sequence[str], out_suffix: str = "_vec"):
    """Fitted MLlib one-hot encoding with the training width: values unseen in
    ``train`` give an all-zero vector.  Returns the fitted pipeline model."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import OneHotEncoder, StringIndexer

    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep", stringOrderType="alphabetAsc")
              for c in cols]
    # the extra 'unseen' index is the last one, so dropLast removes exactly it
    stages.append(OneHotEncoder(inputCols=[f"{c}_idx" for c in cols], outputCols=[f"{c}{out_suffix}" for c in cols],
                                dropLast=True, handleInvalid="error"))
    return Pipeline(stages=stages).fit(train)


def split_fields(df: DataFrame, offsets: Sequence[int], ids: str = "feat_ids", vals: str = "feat_vals") -> DataFrame:
    """Cut a global sparse row into per-field blocks: field f keeps ids in
    [offsets[f], offsets[f + 1]) as local ids (id - offsets[f]) with their values."""
    pairs = F.arrays_zip(F.col(ids).alias("i"), F.col(vals).alias("v"))

    def block(lo: int, hi: int) -> Column:
        return F.filter(pairs, lambda p: (p["i"] >= F.lit(lo)) & (p["i"] < F.lit(hi)))

    def local_ids(lo: int, hi: int) -> Column:
        return F.transform(block(lo, hi), lambda p: p["i"] - F.lit(lo))

    out = df
    for f in range(len(offsets) - 1):
        lo, hi = offsets[f], offsets[f + 1]
        out = (out.withColumn(f"field{f}_ids", local_ids(lo, hi))
                  .withColumn(f"field{f}_vals", F.transform(block(lo, hi), lambda p: p["v"])))
    return out


def truncate_features(train: DataFrame, cols: Sequence[str], others: Sequence[DataFrame] = ()):
    """Cut the array columns of ``train`` (and of ``others``) to the length of the
    shortest training row; returns the frames in the same order."""
    width = train.agg(F.min(F.size(F.col(cols[0])))).first()[0] or 0
    return [d.select(*[F.slice(F.col(c), 1, width).alias(c) if c in cols else F.col(c) for c in d.columns])
            for d in (train, *others)]


def session_lengths(df: DataFrame, cols: Sequence[str], max_sessions: int = 5) -> DataFrame:
    """For session array columns ``cols``: how many are non-empty, and the lengths of
    the non-empty ones in order, zero-padded to ``max_sessions``."""
    lengths = F.array(*[F.coalesce(F.size(F.col(c)), F.lit(0)).cast("int") for c in cols])
    kept = F.filter(lengths, lambda n: n > 0)
    return df.withColumn("n_sessions", F.size(kept).cast("int")).withColumn(
        "session_lengths", pad_sequence(kept, max_sessions, 0, "int"))


def embedding_pool(df: DataFrame, key: str, ids: str, table: DataFrame, vals: str | None = None,
                   mode: str = "mean", dim: int | None = None) -> DataFrame:
    """Look up each id's vector in ``table`` (id, vector), scale it by its value and
    pool per row: ``mean`` over the ids found (masked mean; no ids gives nulls) or
    ``concat`` in position order.  One explode, one join and one regroup by key."""
    pairs = F.arrays_zip(F.col(ids).alias("i"), (F.col(vals) if vals else
                                                  F.transform(F.col(ids), lambda _: F.lit(1.0))).alias("v"))
    ex = df.select(key, F.posexplode(pairs).alias("pos", "_p"))
    hit = ex.join(table.select(F.col("id").alias("_id"), "vector"), F.col("_p.i") == F.col("_id"))
    scaled = hit.select(key, "pos", F.transform("vector", lambda x: x * F.col("_p.v")).alias("_s"))
    if mode == "concat":
        g = scaled.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("pos", "_s"))).alias("_l"))
        pooled = g.select(key, F.flatten(F.col("_l._s")).alias("pooled"))
    else:
        if dim is None:
            raise ValueError("mean pooling needs the vector dimension")
        ex2 = scaled.select(key, F.posexplode("_s").alias("d", "x"))
        per = ex2.groupBy(key, "d").agg(F.avg("x").alias("x"))
        g = per.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("d", "x"))).alias("_l"))
        pooled = g.select(key, F.col("_l.x").alias("pooled"))
    return df.join(pooled, key, "left")
