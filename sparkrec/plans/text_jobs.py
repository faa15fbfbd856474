"""Suggestion-log and sparse-row parsing jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.operators import metrics, text
from sparkrec.session import work_path, write_table
from sparkrec.sources.tables import load_table


def _log(spark, data_dir):
    return load_table(spark, data_dir, "query_log")


def query_log_parse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per shown suggestion with its 0-based position and probability;
    rows whose JSON does not parse are written to a quarantine table."""
    rows, bad = text.query_log_entries(_log(spark, data_dir))
    base = out_dir or work_path(spark, "query_log_parse")
    if base:
        write_table(bad, f"{base}/rejected")
        return write_table(rows, f"{base}/suggestions")
    return rows


QUERY_LOG_PARSE_SQL = """
WITH p AS (SELECT query_id, TRY_CAST(query_prediction AS JSON) AS j FROM query_log),
e AS (SELECT query_id, map_entries(json_transform(j, '"MAP(VARCHAR, VARCHAR)"')) AS es
      FROM p WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'),
k AS (SELECT query_id, unnest(es) AS kv, generate_subscripts(es, 1) - 1 AS position FROM e)
SELECT query_id, CAST(position AS INT) AS position, kv.key AS suggestion, CAST(kv.value AS DOUBLE) AS probability
FROM k
"""


def query_doc_groups(spark: SparkSession, data_dir: str, negatives: int = 4) -> DataFrame:
    """Clicked rows as text-matching groups: prefix, clicked title, four other suggestions."""
    return text.query_doc_groups(_log(spark, data_dir), negatives)


def char_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters of clicked prefixes and titles with counts; ids from 2 in
    code-point order after padding (0) and unknown (1)."""
    return text.char_vocab(_log(spark, data_dir))


CHAR_VOCAB_SQL = """
WITH c AS (
  SELECT unnest(string_split(prefix, '')) AS token FROM query_log WHERE label = 1
  UNION ALL
  SELECT unnest(string_split(title, '')) FROM query_log WHERE label = 1),
n AS (SELECT token, count(*) AS count FROM c WHERE token <> '' GROUP BY 1)
SELECT token, CAST(row_number() OVER (ORDER BY token) + 1 AS INT) AS token_id, count FROM n
"""


def query_text_ids(spark: SparkSession, data_dir: str, max_len: int = 10) -> DataFrame:
    """Prefix and title as 10 character ids each (unknown 1, padding 0) with true lengths."""
    log = _log(spark, data_dir)
    vocab = text.char_vocab(log)
    p = text.text_to_ids(log, "query_id", "prefix", vocab, max_len)
    t = text.text_to_ids(log, "query_id", "title", vocab, max_len)
    return p.join(t, "query_id").select("query_id", "prefix_ids", "prefix_len", "title_ids", "title_len")


def sparse_lines_parse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sparse text rows as a label with aligned id and value arrays in line order;
    malformed lines are written to a quarantine table with a reason."""
    good, bad = text.parse_sparse_lines(load_table(spark, data_dir, "sparse_lines"))
    base = out_dir or work_path(spark, "sparse_lines_parse")
    if base:
        write_table(bad, f"{base}/rejected")
        return write_table(good, f"{base}/rows")
    return good


def sparse_token_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense ids for whole 'id:value' tokens by number of lines containing them."""
    return text.sparse_token_vocab(load_table(spark, data_dir, "sparse_lines"))


def match_scores(spark: SparkSession, data_dir: str, negatives: int = 4) -> DataFrame:
    """How well characters alone tell the clicked title from other suggestions: per candidate
    the cosine of its character counts with the prefix's, and the softmax over the query."""
    texts = F.concat(F.array("positive"), F.col("negatives"))
    groups = text.query_doc_groups(_log(spark, data_dir), negatives).select("query_id", "prefix", texts.alias("texts"))
    counts = lambda chars, of: F.transform(of, lambda c: F.size(F.filter(chars, lambda x: x == c)).cast("double"))
    every = F.array_distinct(F.flatten(F.transform("texts", text.characters)))
    vectors = groups.withColumn("letters", F.array_union(text.characters("prefix"), every)).select(
        "query_id", "texts", counts(text.characters("prefix"), F.col("letters")).alias("query_vec"),
        F.transform("texts", lambda t: counts(text.characters(t), F.col("letters"))).alias("candidate_vecs"))
    scored = metrics.match_scores(vectors)
    rows = F.posexplode(F.arrays_zip("texts", "cosines", "probabilities")).alias("candidate", "_c")
    return scored.select("query_id", "loss", rows).select(
        "query_id", "candidate", F.col("_c.texts").alias("text"), F.col("_c.cosines").alias("cosine"),
        F.col("_c.probabilities").alias("probability"), "loss")
