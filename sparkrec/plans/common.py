"""Inputs shared by many jobs, and the SQL that defines them for cross-checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.operators.ratings import current_ratings, explicit
from sparkrec.sources.tables import load_table


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rating per (user, item) from the rating feed, implicit zeros included."""
    ev = load_table(spark, data_dir, "rating_events").select(
        "user_id", "item_id", "rating", "ts", "ingest_ts")
    return current_ratings(ev)


def explicit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ratings greater than zero."""
    return explicit(ratings(spark, data_dir))


def impressions(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Ad impressions with repeated deliveries removed (copies share their imp_id)."""
    df = load_table(spark, data_dir, "ad_impressions")
    if columns is not None:
        df = df.select("imp_id", *[c for c in columns if c != "imp_id"])
    return df.distinct()


def bandit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bandit log with repeated deliveries removed and lost rewards dropped."""
    df = load_table(spark, data_dir, "bandit_log").select(
        "event_id", "ts", "arrival_ts", "context_id", "arm_id", "reward")
    return df.dropDuplicates(["event_id"]).where(F.col("reward").isNotNull())


COUNTERS = [f"i{j}" for j in range(1, 14)]
CATEGORIES = [f"c{j}" for j in range(1, 27)]

# DuckDB fragments over views named after the raw tables.
CURRENT_RATINGS_SQL = """
current AS (
  SELECT user_id, item_id,
         arg_max(rating, (ts, ingest_ts, rating)) AS rating,
         max(ts) AS ts
  FROM rating_events WHERE rating IS NOT NULL
  GROUP BY user_id, item_id
)"""

EXPLICIT_RATINGS_SQL = CURRENT_RATINGS_SQL + """,
expl AS (SELECT * FROM current WHERE rating > 0)"""

IMPRESSIONS_SQL = """
imps AS (SELECT DISTINCT ON (imp_id) * FROM ad_impressions ORDER BY imp_id)"""
