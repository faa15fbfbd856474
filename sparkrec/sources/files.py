"""Text-file sources and file sinks.

Readers turn the workload's interchange formats (delimited files, ``::``
rating dumps, JSON lines, LIBSVM and libFM rows, field-aware rows, the raw
suggestion log, CSV shards) into DataFrames; writers emit LIBSVM text, CSV and
Parquet shards and prediction files.  Everything is a Spark reader or writer
plus column expressions, so files are split across tasks and never pass
through the driver.  Writers refuse to overwrite: each output goes to a new
folder.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from sparkrec.functions.ranking import global_rank
from sparkrec.operators import text
from sparkrec.operators.encoding import format_decimal

# ---------------------------------------------------------------- readers


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = ",", header: bool = False,
                   encoding: str = "UTF-8", columns: Sequence[str] | None = None) -> DataFrame:
    """Typed CSV / TSV (gzip and other codecs by file extension), optionally keeping
    only ``columns`` so the rest are pruned at the scan."""
    df = (spark.read.schema(schema).option("sep", sep).option("header", header)
               .option("encoding", encoding).option("mode", "PERMISSIVE").csv(path))
    return df.select(*columns) if columns else df


def read_lenient(spark: SparkSession, path: str, schema: str, sep: str = ";",
                 encoding: str = "ISO-8859-1") -> DataFrame:
    """Latin-1 delimited file whose malformed lines (wrong field count or types) are skipped."""
    return (spark.read.schema(schema).option("sep", sep).option("header", False)
                 .option("encoding", encoding).option("mode", "DROPMALFORMED").csv(path))


# '::'-separated dumps of ratings, users and items, with their column types
RATING_DUMP_SCHEMAS = {
    "ratings": "user_id long, item_id long, rating double, ts long",
    "users": "user_id long, gender string, age int, occupation int, zip_code string",
    "items": "item_id long, title string, genres string",
}


def read_ratings(spark: SparkSession, path: str, kind: str = "ratings") -> DataFrame:
    """A ``::``-separated ratings, users or items dump with its preset schema; rating
    times (seconds since the epoch) become timestamps."""
    df = spark.read.schema(RATING_DUMP_SCHEMAS[kind]).option("sep", "::").csv(path)
    return df.withColumn("ts", F.timestamp_seconds("ts")) if kind == "ratings" else df


def read_with_defaults(spark: SparkSession, path: str, schema: str, defaults: Mapping[str, object],
                       label: str | None = None, sep: str = ",", header: bool = False) -> DataFrame:
    """Delimited file where an empty field takes its column's default; the label
    column, when named, is moved last and renamed ``label``."""
    df = read_delimited(spark, path, schema, sep, header).fillna(dict(defaults))
    if label:
        df = df.select(*[c for c in df.columns if c != label], F.col(label).alias("label"))
    return df


def read_json_lines(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """One (possibly nested) JSON record per line; single quotes are accepted and
    unparsable lines keep their text in ``_corrupt_record``."""
    r = spark.read.option("allowSingleQuotes", True).option("mode", "PERMISSIVE")
    if schema:
        r = r.schema(schema)
    return r.json(path)


def _lines(spark: SparkSession, paths, split: str | None = None) -> DataFrame:
    """Text lines with a file-order id: (file, byte-order row id) sorts lines as in the files."""
    df = spark.read.text(paths).select(F.input_file_name().alias("_file"), F.col("value").alias("line"),
                                       F.monotonically_increasing_id().alias("line_id"))
    return df.withColumn("split", F.lit(split)) if split is not None else df


def read_libsvm(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """LIBSVM rows ``label id:value ...`` as (line_id, label, ids, vals) in file order,
    ids and values in token order with repeats kept; rejected lines come back
    separately with a reason.  Unlike Spark's ``libsvm`` source, ids need not be
    ascending or one-based."""
    return text.parse_sparse_lines(_lines(spark, path).drop("_file"))


def read_libfm(spark: SparkSession, paths: Mapping[str, str], loss: str = "logloss") -> DataFrame:
    """libFM files of several splits with one shared dictionary: each whole
    ``id:value`` token is one category, numbered by (lines holding it desc, token).
    Rows are (split, line_id, label, token_ids); with log loss a label above 0 is 1
    and any other label 0."""
    lines = None
    for split, p in paths.items():
        part = _lines(spark, p, split).drop("_file")
        lines = part if lines is None else lines.unionByName(part)
    toks = F.filter(F.split(F.trim(F.regexp_replace("line", r"\s+", " ")), " "), lambda t: t != F.lit(""))
    rows = lines.select("split", "line_id", toks.alias("_t")).where(F.size("_t") >= 1)
    raw_label = F.col("_t")[0].try_cast("double")
    label = F.when(raw_label > 0, 1.0).otherwise(0.0) if loss == "logloss" else raw_label
    rows = rows.select("split", "line_id", label.alias("label"), F.slice("_t", 2, 1 << 30).alias("_f"))
    tokens = rows.select("split", "line_id", F.posexplode("_f").alias("pos", "token"))
    counts = (tokens.select("split", "line_id", "token").distinct()
                    .groupBy("token").agg(F.count(F.lit(1)).alias("lines")))
    vocab = global_rank(counts, [F.col("lines").desc(), F.col("token").asc()], rank_col="token_id")
    coded = (tokens.join(vocab.select("token", "token_id"), "token")
                   .groupBy("split", "line_id")
                   .agg(F.sort_array(F.collect_list(F.struct("pos", "token_id"))).alias("_c")))
    return (rows.join(coded, ["split", "line_id"], "left")
                .select("split", "line_id", "label",
                        F.coalesce(F.col("_c.token_id"), F.array().cast("array<int>")).alias("token_ids")))


def read_field_features(spark: SparkSession, path: str,
                        field_meta: str | None = None) -> tuple[DataFrame, DataFrame | None]:
    """Field-aware rows ``label field:feature:value ...``: one feature per field, the
    last token of a field winning.  Returns (line_id, label, fields, features, vals)
    sorted by field, and the field sizes read from the ``field,size`` side file."""
    toks = F.filter(F.split(F.trim(F.regexp_replace("line", r"\s+", " ")), " "), lambda t: t != F.lit(""))
    rows = _lines(spark, path).select("line_id", toks.alias("_t")).where(F.size("_t") >= 1)
    ex = rows.select("line_id", F.posexplode(F.slice("_t", 2, 1 << 30)).alias("pos", "tok"))
    parts = F.split("tok", ":")
    ex = ex.where(F.size(parts) == 3).select(
        "line_id", "pos", parts[0].try_cast("int").alias("field"), parts[1].try_cast("long").alias("feature"),
        parts[2].try_cast("double").alias("value"))
    last = (ex.where(F.col("field").isNotNull() & F.col("feature").isNotNull())
              .groupBy("line_id", "field")
              .agg(F.max_by(F.struct("feature", "value"), "pos").alias("_fv")))
    per_line = last.groupBy("line_id").agg(F.sort_array(F.collect_list(F.struct("field", "_fv"))).alias("_l"))
    out = (rows.select("line_id", F.col("_t")[0].try_cast("double").alias("label"))
               .join(per_line, "line_id", "left")
               .select("line_id", "label", F.col("_l.field").alias("fields"),
                       F.col("_l._fv.feature").alias("features"), F.col("_l._fv.value").alias("vals")))
    sizes = read_delimited(spark, field_meta, "field int, size long") if field_meta else None
    return out, sizes


def read_query_log(spark: SparkSession, path: str) -> DataFrame:
    """The suggestion log as tab-separated text (prefix, suggestion JSON, title, tag,
    label) with a file-order ``query_id``; lines with fewer than five fields are dropped."""
    parts = F.split("line", "\t")
    return (_lines(spark, path).where(F.size(parts) >= 5)
                               .select(F.col("line_id").alias("query_id"), parts[0].alias("prefix"),
                                       parts[1].alias("query_prediction"), parts[2].alias("title"),
                                       parts[3].alias("tag"), parts[4].try_cast("int").alias("label")))


def read_shards(spark: SparkSession, directory: str, prefix: str, labels: int = 1,
                sep: str = ",") -> DataFrame:
    """All CSV files in ``directory`` whose names start with ``prefix`` as one table:
    the leading columns become the ``features`` array, the trailing ``labels``
    columns ``label_0`` ... (``label`` when there is one)."""
    df = spark.read.option("pathGlobFilter", f"{prefix}*").option("sep", sep).option("inferSchema", False).csv(directory)
    cols = df.columns
    feats, labs = cols[:len(cols) - labels], cols[len(cols) - labels:]
    names = ["label"] if labels == 1 else [f"label_{j}" for j in range(labels)]
    return df.select(F.array(*[F.col(c).try_cast("double") for c in feats]).alias("features"),
                     *[F.col(c).try_cast("double").alias(n) for c, n in zip(labs, names)])


# ---------------------------------------------------------------- writers

def libsvm_line(label: str = "label", ids: str = "feat_ids", vals: str = "feat_vals") -> Column:
    """'label id:value ...' with values at six decimals, trailing zeros removed."""
    tokens = F.transform(F.arrays_zip(F.col(ids).alias("i"), F.col(vals).alias("v")),
                         lambda t: F.concat(t["i"].cast("string"), F.lit(":"), format_decimal(t["v"])))
    return F.concat_ws(" ", F.col(label).cast("string"), F.array_join(tokens, " "))


def write_libsvm(df: DataFrame, path: str, label: str = "label", ids: str = "feat_ids", vals: str = "feat_vals",
                 feature_map: DataFrame | None = None) -> None:
    """LIBSVM text under ``path`` (one file per task), the feature map as Parquet beside it."""
    df.select(libsvm_line(label, ids, vals).alias("value")).write.mode("errorifexists").text(path)
    if feature_map is not None:
        feature_map.write.mode("errorifexists").parquet(path.rstrip("/") + "_feature_map")


def write_csv_shards(df: DataFrame, path: str, features: str, labels: Sequence[str], n: int = 10) -> None:
    """Features then labels as CSV in ``n`` near-equal files (round-robin repartition)."""
    width = df.select(F.max(F.size(features))).first()[0] or 0
    cols = [F.col(features)[j].alias(f"f{j}") for j in range(width)]
    (df.select(*cols, *labels).repartition(n)
       .write.mode("errorifexists").option("header", False).csv(path))


def write_training_shards(df: DataFrame, path: str, n: int = 10, split: str = "split",
                          shard_key: str | None = None) -> None:
    """Compressed typed records (feature arrays and per-task labels) as zstd Parquet,
    one folder per split and ``n`` near-equal files in each: rows are dealt to
    shards by a hash of ``shard_key`` (default: round-robin)."""
    part = df.repartition(n, shard_key) if shard_key else df.repartition(n)
    part.write.mode("errorifexists").option("compression", "zstd").partitionBy(split).parquet(path)


def write_predictions(df: DataFrame, path: str, key: str, probability: str = "probability") -> None:
    """``(id, probability)`` rows as CSV with a header."""
    (df.select(F.col(key).alias("id"), F.col(probability).alias("probability"))
       .write.mode("errorifexists").option("header", True).csv(path))


# ---------------------------------------------------------------- stored tables and models

def materialized_path(base: str, name: str, inputs: Sequence[str], params: Mapping[str, object]) -> str:
    """Folder for a derived table, keyed by its inputs and parameters."""
    key = json.dumps({"inputs": list(inputs), "params": dict(params)}, sort_keys=True, default=str)
    return f"{base.rstrip('/')}/{name}-{hashlib.sha1(key.encode()).hexdigest()[:16]}"


def materialize(spark: SparkSession, build: Callable[[], DataFrame], path: str) -> DataFrame:
    """Load the derived table at ``path`` if it is there, else build, store and load it."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        build().write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)


def save_model(spark: SparkSession, params: Mapping[str, object], path: str, metadata: Mapping | None = None,
               version: str | None = None) -> str:
    """Store named parameter arrays as a Parquet table (name, shape, values) and the
    metadata as JSON in ``path/<version>`` (default: today's date); returns that folder."""
    import numpy as np

    version = version or _dt.date.today().strftime("%Y%m%d")
    folder = f"{path.rstrip('/')}/{version}"
    rows = [(k, [int(s) for s in np.shape(v)], np.asarray(v, dtype=float).ravel().tolist())
            for k, v in params.items()]
    (spark.createDataFrame(rows, "name string, shape array<int>, values array<double>")
          .write.mode("errorifexists").parquet(f"{folder}/params"))
    meta = json.dumps(dict(metadata or {}), sort_keys=True, default=str)
    spark.createDataFrame([(meta,)], "value string").coalesce(1).write.mode("errorifexists").text(f"{folder}/meta")
    return folder


def load_model(spark: SparkSession, folder: str) -> tuple[dict, dict]:
    """Parameters and metadata stored by ``save_model``."""
    import numpy as np

    params = {r["name"]: np.asarray(r["values"], dtype=float).reshape(r["shape"])
              for r in spark.read.parquet(f"{folder}/params").collect()}
    meta = spark.read.text(f"{folder}/meta").first()
    return params, (json.loads(meta["value"]) if meta else {})
