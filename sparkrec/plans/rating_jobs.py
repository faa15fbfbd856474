"""Rating-feed cleaning, summaries, indexes and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.functions.ranking import dense_index, global_rank
from sparkrec.operators import cleaning, ratings as rops, splits
from sparkrec.plans.common import CURRENT_RATINGS_SQL, EXPLICIT_RATINGS_SQL, explicit_ratings, ratings
from sparkrec.session import work_path, write_table
from sparkrec.sources.tables import load_table


def rating_cleaning(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current ratings of known users and items, tagged explicit or implicit.

    Null-rating rows and rows naming an unknown user or item are written to a
    separate rejected table with a reason; the cleaned table is written too.
    """
    events = load_table(spark, data_dir, "rating_events")
    members = load_table(spark, data_dir, "members").select("user_id")
    catalog = load_table(spark, data_dir, "catalog").select("item_id")
    clean, rejected = cleaning.clean_ratings(events, members, catalog)
    base = out_dir or work_path(spark, "rating_cleaning")
    if base:
        write_table(rejected, f"{base}/rejected")
        return write_table(clean, f"{base}/ratings")
    return clean


RATING_CLEANING_SQL = "WITH" + CURRENT_RATINGS_SQL + """
SELECT user_id, item_id, rating, ts,
       CASE WHEN rating = 0 THEN 'implicit' ELSE 'explicit' END AS feedback
FROM current
WHERE user_id IN (SELECT user_id FROM members) AND item_id IN (SELECT item_id FROM catalog)
"""


def activity_filter(spark: SparkSession, data_dir: str, min_user: int = 100,
                    min_item: int = 100) -> DataFrame:
    """Explicit ratings of users with >= 100 rated items, then of items with >= 100 such users."""
    return rops.filter_activity(explicit_ratings(spark, data_dir), min_user, min_item).select(
        "user_id", "item_id", "rating")


ACTIVITY_FILTER_SQL = "WITH" + EXPLICIT_RATINGS_SQL + """,
au AS (SELECT user_id FROM expl GROUP BY 1 HAVING count(DISTINCT item_id) >= 100),
k AS (SELECT * FROM expl WHERE user_id IN (SELECT user_id FROM au)),
pi AS (SELECT item_id FROM k GROUP BY 1 HAVING count(DISTINCT user_id) >= 100)
SELECT user_id, item_id, rating FROM k WHERE item_id IN (SELECT item_id FROM pi)
"""


def popular_items(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The 10 items with the largest sum of explicit current ratings, with title and author."""
    catalog = load_table(spark, data_dir, "catalog")
    return rops.popular_items(ratings(spark, data_dir), catalog, n)


POPULAR_ITEMS_SQL = "WITH" + EXPLICIT_RATINGS_SQL + """,
s AS (SELECT item_id, sum(rating) AS rating_sum, count(DISTINCT user_id) AS raters FROM expl GROUP BY 1),
t AS (SELECT *, CAST(row_number() OVER (ORDER BY rating_sum DESC, item_id) AS INT) AS rank FROM s)
SELECT t.rank, t.item_id, t.rating_sum, t.raters, c.title, c.author
FROM t LEFT JOIN catalog c ON c.item_id = t.item_id WHERE t.rank <= 10
"""


def rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users and items, rating count, mean rating and sparsity of explicit ratings."""
    return rops.dataset_profile(explicit_ratings(spark, data_dir))


RATING_PROFILE_SQL = "WITH" + EXPLICIT_RATINGS_SQL + """
SELECT count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS items, count(*) AS ratings,
       avg(rating) AS mean_rating,
       CASE WHEN count(*) > 0 THEN
         1 - count(*) / (count(DISTINCT user_id)::DOUBLE * count(DISTINCT item_id)) END AS sparsity
FROM expl
"""


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current pairs per rating value with their share and feedback kind."""
    vc = rops.value_counts(ratings(spark, data_dir), "rating", "pairs")
    return vc.select("rating", "pairs", "share", rops.feedback_kind("rating").alias("feedback"))


RATING_DISTRIBUTION_SQL = "WITH" + CURRENT_RATINGS_SQL + """
SELECT rating, count(*) AS pairs, count(*) / sum(count(*)) OVER () AS share,
       CASE WHEN rating = 0 THEN 'implicit' ELSE 'explicit' END AS feedback
FROM current GROUP BY rating
"""


def item_index_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0-based index of rated items in ascending item_id order."""
    return dense_index(ratings(spark, data_dir), "item_id", index_col="idx").select("item_id", F.col("idx").cast("int"))


ITEM_INDEX_SORTED_SQL = "WITH" + CURRENT_RATINGS_SQL + """
SELECT item_id, CAST(row_number() OVER (ORDER BY item_id) - 1 AS INT) AS idx
FROM (SELECT DISTINCT item_id FROM current)
"""


def user_index_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0-based user index in order of each user's first rating event."""
    ev = load_table(spark, data_dir, "rating_events").select("user_id", "ts")
    first = ev.groupBy("user_id").agg(F.min("ts").alias("first_ts"))
    return global_rank(first, [F.col("first_ts").asc(), F.col("user_id").asc()],
                       rank_col="idx").select("user_id", F.col("idx").cast("int"), "first_ts")


USER_INDEX_FIRST_SEEN_SQL = """
SELECT user_id, CAST(row_number() OVER (ORDER BY first_ts, user_id) - 1 AS INT) AS idx, first_ts
FROM (SELECT user_id, min(ts) AS first_ts FROM rating_events GROUP BY 1)
"""


def per_user_split(spark: SparkSession, data_dir: str, x: float = 0.8) -> DataFrame:
    """Each user's first 80% of current ratings in (ts, item_id) order train, the rest test."""
    return splits.per_user_split(ratings(spark, data_dir), x).select(
        "user_id", "item_id", "rating", "ts", "split")


PER_USER_SPLIT_SQL = "WITH" + CURRENT_RATINGS_SQL + """
SELECT user_id, item_id, rating, ts,
       CASE WHEN row_number() OVER (PARTITION BY user_id ORDER BY ts, item_id)
                 <= round_even(count(*) OVER (PARTITION BY user_id) * 0.8, 0)
            THEN 'train' ELSE 'test' END AS split
FROM current
"""
