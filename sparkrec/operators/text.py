"""Text-format parsing and character encoders.

Parsing stays in Spark expressions: ``from_json`` for the suggestion objects,
``split`` / ``regexp`` checks for sparse rows.  Rows that do not parse are
returned separately with a reason instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrec.functions.ranking import global_rank

SUGGESTIONS_TYPE = "map<string,string>"


def parse_suggestions(df: DataFrame, col: str = "query_prediction") -> DataFrame:
    """Add ``_entries``: the JSON object's (key, value) entries in object order,
    null when the object does not parse (truncated, empty or not an object)."""
    parsed = F.from_json(F.col(col), SUGGESTIONS_TYPE, {"mode": "PERMISSIVE"})
    return df.withColumn("_entries", F.map_entries(parsed))


def query_log_entries(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row per shown suggestion with position and probability, rejected rows)."""
    p = parse_suggestions(log)
    good = p.where(F.col("_entries").isNotNull())
    rows = good.select("query_id", F.posexplode("_entries").alias("position", "_e")).select(
        "query_id", F.col("position").cast("int"), F.col("_e.key").alias("suggestion"),
        F.col("_e.value").cast("double").alias("probability"))
    bad = p.where(F.col("_entries").isNull()).select(
        "query_id", F.when(F.coalesce(F.length(F.trim("query_prediction")), F.lit(0)) == 0, F.lit("empty"))
        .otherwise(F.lit("malformed_json")).alias("reason"))
    return rows, bad


def query_doc_groups(log: DataFrame, negatives: int = 4) -> DataFrame:
    """Clicked rows: prefix, clicked title as positive and the first ``negatives``
    suggestions that differ from the title; rows with fewer are dropped."""
    p = parse_suggestions(log.where(F.col("label") == 1))
    keys = F.transform("_entries", lambda e: e["key"])
    others = F.filter(keys, lambda k: k != F.col("title"))
    out = p.where(F.col("_entries").isNotNull()).select(
        "query_id", "prefix", F.col("title").alias("positive"), F.slice(others, 1, negatives).alias("negatives"))
    return out.where(F.size("negatives") >= negatives)


def characters(col) -> Column:
    """The string's Unicode code points as one-character strings, in order."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(c, F.lit(r"(?s)(.)"), 1)


def char_vocab(log: DataFrame, cols=("prefix", "title"), reserved: int = 2) -> DataFrame:
    """Characters of clicked rows with counts; ids from ``reserved`` in code-point order
    (0 is padding, 1 unknown)."""
    clicked = log.where(F.col("label") == 1)
    chars = clicked.select(F.explode(F.concat(*[F.coalesce(characters(c), F.array().cast("array<string>"))
                                                for c in cols])).alias("token"))
    counts = chars.groupBy("token").agg(F.count(F.lit(1)).alias("count"))
    ranked = global_rank(counts, [F.col("token").asc()], rank_col="token_id", base=reserved)
    return ranked.select("token", F.col("token_id").cast("int"), "count")


def text_to_ids(df: DataFrame, key: str, col: str, vocab: DataFrame, max_len: int = 10,
                unknown: int = 1, pad: int = 0) -> DataFrame:
    """(key, <col>_ids of exactly max_len ids, <col>_len): the first max_len
    characters looked up in ``vocab``, unknown characters as ``unknown``, padded."""
    chars = df.select(key, F.posexplode(F.slice(characters(col), 1, max_len)).alias("pos", "token"))
    ids = (chars.join(vocab.select("token", "token_id"), "token", "left")
                .select(key, "pos", F.coalesce("token_id", F.lit(unknown)).alias("tid")))
    grouped = ids.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("pos", "tid"))).alias("_t"))
    out = df.select(key).join(grouped, key, "left")
    seq = F.coalesce(F.col("_t.tid"), F.array().cast("array<int>")).cast("array<int>")
    padded = F.concat(seq, F.array_repeat(F.lit(pad).cast("int"), F.lit(max_len) - F.size(seq)))
    return out.select(key, padded.alias(f"{col}_ids"), F.size(seq).cast("int").alias(f"{col}_len"))


def texts_to_ids(df: DataFrame, key: str, cols, vocab: DataFrame, unknown: int = 1) -> DataFrame:
    """(key, <col>_ids per text column): every character of each whole text looked
    up in ``vocab`` (unknown characters as ``unknown``), in order, without padding
    or truncation.  One explode, one join with the vocabulary and one regroup by key
    serve all columns; an empty or null text gives an empty array."""
    cols = list(cols)
    slots = df.select(key, F.posexplode(F.array(*[F.col(c).cast("string") for c in cols])).alias("_slot", "_text"))
    chars = slots.select(key, "_slot", F.posexplode(F.coalesce(characters("_text"), F.array().cast("array<string>")))
                         .alias("_pos", "token"))
    ids = (chars.join(vocab.select("token", "token_id"), "token", "left")
                .select(key, "_slot", "_pos", F.coalesce("token_id", F.lit(unknown)).cast("int").alias("_tid")))
    grouped = ids.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("_slot", "_pos", "_tid"))).alias("_t"))
    out = df.select(key).join(grouped, key, "left")
    empty = F.array().cast("array<struct<_slot:int,_pos:int,_tid:int>>")

    def slot_ids(j: int) -> Column:
        return F.transform(F.filter(F.coalesce("_t", empty), lambda s: s["_slot"] == F.lit(j)), lambda s: s["_tid"])

    return out.select(key, *[slot_ids(j).alias(f"{c}_ids") for j, c in enumerate(cols)])


def bag_of_tokens(df: DataFrame, key: str, col: str, vocab: DataFrame, unknown: int = 1) -> DataFrame:
    """Character counts of each whole text as (key, token_id, count), characters
    missing from ``vocab`` pooled under ``unknown``."""
    chars = df.select(key, F.explode(F.coalesce(characters(col), F.array().cast("array<string>"))).alias("token"))
    ids = chars.join(vocab.select("token", "token_id"), "token", "left").select(
        key, F.coalesce("token_id", F.lit(unknown)).cast("int").alias("token_id"))
    return ids.groupBy(key, "token_id").agg(F.count(F.lit(1)).alias("count"))


def query_doc_pairs(log: DataFrame, vocab: DataFrame, encoding: str = "ids", max_len: int = 10) -> DataFrame:
    """(query_id, prefix, title, label) pairs of the suggestion log encoded for a
    matcher: ``ids`` gives fixed-length character ids (``text_to_ids``), ``whole``
    every character of each text, ``bag`` character counts as a map."""
    if encoding == "ids":
        p = text_to_ids(log, "query_id", "prefix", vocab, max_len)
        t = text_to_ids(log, "query_id", "title", vocab, max_len)
        enc = p.join(t, "query_id")
    elif encoding == "whole":
        enc = texts_to_ids(log, "query_id", ["prefix", "title"], vocab)
    elif encoding == "bag":
        bags = [bag_of_tokens(log, "query_id", c, vocab).groupBy("query_id").agg(
            F.map_from_entries(F.collect_list(F.struct("token_id", "count"))).alias(f"{c}_bag"))
            for c in ("prefix", "title")]
        enc = log.select("query_id").join(bags[0], "query_id", "left").join(bags[1], "query_id", "left")
    else:
        raise ValueError(f"unknown encoding {encoding!r}")
    return log.select("query_id", "label").join(enc, "query_id")


# ---------------------------------------------------------------- sparse rows

_ID = r"^[0-9]+$"
_NUM = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_sparse_lines(df: DataFrame, col: str = "line", key: str = "line_id") -> tuple[DataFrame, DataFrame]:
    """Parse 'label id:value ...' rows into (key, label, ids, vals), keeping token
    order and repeats; return (parsed, rejected with a reason).

    The label is 1 or +1 (gives 1) or 0 or -1 (gives 0); every other token must be
    'id:value' with a positive integer id and a decimal value.  A line with any
    malformed token, no label or no feature token is rejected whole.
    """
    toks = F.filter(F.split(F.trim(F.regexp_replace(F.col(col), r"\s+", " ")), " "), lambda t: t != F.lit(""))
    t = df.select(key, toks.alias("_t"))
    label_tok = F.try_element_at(F.col("_t"), F.lit(1))
    feats = F.slice(F.col("_t"), 2, 1 << 30)
    ok_token = F.forall(feats, lambda s: (F.size(F.split(s, ":")) == 2)
                        & F.split(s, ":")[0].rlike(_ID) & F.split(s, ":")[1].rlike(_NUM)
                        & (F.split(s, ":")[0].try_cast("long") > 0))
    label = (F.when(label_tok.isin("1", "+1"), F.lit(1)).when(label_tok.isin("0", "-1"), F.lit(0)))
    reason = (F.when(F.size("_t") == 0, F.lit("blank_line"))
               .when(label.isNull(), F.lit("bad_label"))
               .when(F.size(feats) == 0, F.lit("no_features"))
               .when(~F.coalesce(ok_token, F.lit(False)), F.lit("malformed_token")))
    tagged = t.withColumn("reason", reason).withColumn("_label", label).withColumn("_f", feats)
    good = tagged.where(F.col("reason").isNull()).select(
        key, F.col("_label").cast("int").alias("label"),
        F.transform("_f", lambda s: F.split(s, ":")[0].cast("long")).alias("ids"),
        F.transform("_f", lambda s: F.split(s, ":")[1].cast("double")).alias("vals"))
    bad = tagged.where(F.col("reason").isNotNull()).select(key, "reason")
    return good, bad


def sparse_token_vocab(df: DataFrame, col: str = "line", key: str = "line_id") -> DataFrame:
    """Each whole 'id:value' token of well-formed rows as one category: ids 0, 1, ...
    by (lines containing it desc, token asc)."""
    good, _ = parse_sparse_lines(df, col, key)
    toks = F.filter(F.split(F.trim(F.regexp_replace(F.col(col), r"\s+", " ")), " "), lambda t: t != F.lit(""))
    lines = df.join(good.select(key), key, "left_semi").select(
        key, F.explode(F.array_distinct(F.slice(toks, 2, 1 << 30))).alias("token"))
    counts = lines.groupBy("token").agg(F.count(F.lit(1)).alias("lines"))
    ranked = global_rank(counts, [F.col("lines").desc(), F.col("token").asc()], rank_col="token_id")
    return ranked.select("token", F.col("token_id").cast("int"), "lines")
