"""Sequence samples and negatives over current ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkrec.operators import samples
from sparkrec.plans.common import ratings
from sparkrec.sources.tables import load_table


def history_samples(spark: SparkSession, data_dir: str, max_len: int = 50, seed: int = 42) -> DataFrame:
    """For each user's second and later rating: the latest 50 earlier items, the
    target item and one reproducible unseen negative."""
    return samples.history_samples(ratings(spark, data_dir), max_len, seed)


def leave_last_out(spark: SparkSession, data_dir: str, max_len: int = 50, seed: int = 42) -> DataFrame:
    """Each user's last rating as the positive with up to 50 earlier items and one unseen negative."""
    return samples.leave_last_out(ratings(spark, data_dir), max_len, seed)


def negative_samples(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """One reproducible uniform unseen item per explicit rating."""
    return samples.rating_negatives(ratings(spark, data_dir), seed)


def session_histories(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """For every browsing session: what the user looked at in the five sessions before it."""
    views = load_table(spark, data_dir, "item_views").select("view_id", "ts", "session_id", "user_id", "item_id", "clicked")
    return samples.session_histories(views.distinct(), n)


SESSION_HISTORIES_SQL = """
WITH v AS (SELECT DISTINCT view_id, ts, session_id, user_id, item_id, clicked FROM item_views WHERE session_id IS NOT NULL),
s AS (SELECT user_id, session_id, min(ts) AS start, list(item_id ORDER BY ts, view_id) AS items,
             count(*) AS views, CAST(sum(clicked) AS BIGINT) AS clicks FROM v GROUP BY 1, 2),
h AS (SELECT *, coalesce(list(items) OVER (PARTITION BY user_id ORDER BY start, session_id
                                           ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), []) AS history FROM s)
SELECT user_id, session_id, history, CAST(len(history) AS INT) AS n_sessions,
       list_transform([1, 2, 3, 4, 5], lambda i: CAST(coalesce(len(history[i]), 0) AS INT)) AS lengths, views, clicks
FROM h
"""
