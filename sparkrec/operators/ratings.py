"""Rating-log operators: current ratings, feedback kinds, activity filters, profiles.

The rating feed is an append-only log.  A (user, item) pair can be rated many
times and rows can arrive late or twice; the *current* rating of a pair is the
row with the latest ``ts`` among rows with a non-null rating, ties going to the
later ``ingest_ts`` and then the higher rating.  It is computed with one
grouped ``max`` over a struct, which Spark aggregates partially on the map side,
so repeated deliveries are collapsed before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkrec.functions.ranking import top_k


def current_ratings(events: DataFrame, user: str = "user_id", item: str = "item_id",
                    rating: str = "rating", ts: str = "ts", ingest_ts: str = "ingest_ts",
                    keep_ingest: bool = False) -> DataFrame:
    """One row per (user, item): the current rating and its ``ts``."""
    latest = F.max(F.struct(F.col(ts).alias("ts"), F.col(ingest_ts).alias("ingest_ts"),
                            F.col(rating).alias("rating"))).alias("_cur")
    out = (events.where(F.col(rating).isNotNull())
                 .groupBy(F.col(user).alias("user_id"), F.col(item).alias("item_id"))
                 .agg(latest))
    cols = [F.col("user_id"), F.col("item_id"), F.col("_cur.rating").alias("rating"),
            F.col("_cur.ts").alias("ts")]
    if keep_ingest:
        cols.append(F.col("_cur.ingest_ts").alias("ingest_ts"))
    return out.select(*cols)


def explicit(ratings: DataFrame, rating: str = "rating") -> DataFrame:
    """Explicit feedback only: rating > 0 (0 means seen, not rated)."""
    return ratings.where(F.col(rating) > 0)


def feedback_kind(rating_col: str = "rating"):
    """'implicit' for rating 0, else 'explicit'."""
    return F.when(F.col(rating_col) == 0, F.lit("implicit")).otherwise(F.lit("explicit"))


def split_feedback(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(explicit, implicit) ratings."""
    return ratings.where(F.col("rating") != 0), ratings.where(F.col("rating") == 0)


def filter_known(df: DataFrame, dim: DataFrame, key: str, dim_key: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``key`` exists in ``dim`` (left semi join)."""
    dim_key = dim_key or key
    d = dim.select(F.col(dim_key).alias(key)).where(F.col(key).isNotNull())
    return df.join(d, on=key, how="left_semi")


def filter_activity(ratings: DataFrame, min_user: int = 100, min_item: int = 100) -> DataFrame:
    """Active users (>= min_user distinct items), then among their rows popular
    items (>= min_item distinct kept users).  A single pass, not iterated."""
    users = (ratings.groupBy("user_id").agg(F.countDistinct("item_id").alias("n"))
                    .where(F.col("n") >= min_user).select("user_id"))
    kept = ratings.join(users, "user_id", "left_semi")
    items = (kept.groupBy("item_id").agg(F.countDistinct("user_id").alias("n"))
                 .where(F.col("n") >= min_item).select("item_id"))
    return kept.join(items, "item_id", "left_semi")


def dataset_profile(ratings: DataFrame) -> DataFrame:
    """Distinct users, items, rating count, mean and sparsity 1 - n/(users*items)."""
    agg = ratings.agg(F.countDistinct("user_id").alias("users"),
                      F.countDistinct("item_id").alias("items"),
                      F.count(F.lit(1)).alias("ratings"),
                      F.avg("rating").alias("mean_rating"))
    sparsity = F.when(F.col("ratings") > 0,
                      F.lit(1.0) - F.col("ratings") / (F.col("users").cast("double") * F.col("items")))
    return agg.select("users", "items", "ratings", "mean_rating", sparsity.alias("sparsity"))


def value_counts(df: DataFrame, col: str, count_col: str = "pairs") -> DataFrame:
    """Rows per distinct value with its share of all rows."""
    total = Window.partitionBy()
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_col))
    # the counts table has one row per distinct value, so a global window over it is small
    return counts.withColumn("share", F.col(count_col) / F.sum(count_col).over(total))


def popular_items(ratings: DataFrame, items: DataFrame, n: int = 10) -> DataFrame:
    """Top n items by sum of explicit ratings, with catalogue metadata."""
    sums = (explicit(ratings).groupBy("item_id")
            .agg(F.sum("rating").alias("rating_sum"), F.countDistinct("user_id").alias("raters")))
    top = top_k(sums.withColumn("_all", F.lit(0)), "_all",
                [F.col("rating_sum").desc(), F.col("item_id").asc()], n).drop("_all")
    meta = items.select("item_id", "title", "author")
    return (top.join(meta, "item_id", "left")
               .select(F.col("rank").cast("int"), "item_id", "rating_sum", "raters", "title", "author"))



def select_features(df: DataFrame, roles: dict, drop=()) -> DataFrame:
    """Keep the columns named in ``roles`` (role -> list of columns, e.g. label,
    numeric, categorical) in role order, dropping ids and ignored columns."""
    dropped = set(drop)
    cols = [c for group in roles.values() for c in group if c not in dropped]
    return df.select(*cols)


def enrich_interactions(ratings: DataFrame, users: DataFrame, items: DataFrame,
                        user: str = "user_id", item: str = "item_id") -> DataFrame:
    """Interactions with their user and item attributes (inner equi-joins; AQE picks
    broadcast or sort-merge from the measured sizes)."""
    return ratings.join(users, user).join(items, item)


def rating_matrix(ratings: DataFrame, items=None, fill=None, user: str = "user_id",
                  item: str = "item_id", rating: str = "rating") -> DataFrame:
    """User x item ratings with repeated pairs averaged.  With an explicit (short)
    ``items`` list the result is pivoted to one column per item, ``fill`` for
    missing cells; without one it stays in long form (user, item, rating), which
    is what scales."""
    mean = ratings.groupBy(user, item).agg(F.avg(rating).alias(rating))
    if items is None:
        return mean
    wide = mean.groupBy(user).pivot(item, list(items)).agg(F.first(rating))
    return wide.fillna(fill) if fill is not None else wide


def interaction_lists(ratings: DataFrame, by: str = "user_id", other: str = "item_id",
                      rating: str = "rating", order=("ts", "item_id"), block: int = 1024) -> DataFrame:
    """Aligned id and rating lists per ``by`` key in ``order``, cut into blocks of at
    most ``block`` entries: (by, block, ids, ratings).  Positions come from the
    distributed grouped rank, so a key holding a large share of the rows is spread
    over many tasks and never becomes one huge row."""
    from sparkrec.functions.ranking import global_rank

    pos = global_rank(ratings, [F.col(c).asc() for c in order], group_cols=[by], rank_col="_pos")
    blocks = (pos.withColumn("block", (F.col("_pos") / F.lit(block)).cast("int"))
                 .groupBy(by, "block")
                 .agg(F.sort_array(F.collect_list(F.struct("_pos", other, rating))).alias("_l")))
    return blocks.select(by, "block", F.col(f"_l.{other}").alias("ids"), F.col(f"_l.{rating}").alias("ratings"))


def filter_candidates(candidates: DataFrame, ratings: DataFrame, rules=("unhot", "rated"), min_raters: int = 10,
                      user: str = "user_id", item: str = "item_id") -> DataFrame:
    """Keep candidate (user, item) rows passing every rule: ``unhot`` keeps items
    with more than ``min_raters`` raters, ``rated`` keeps items the user has not
    rated.  Both are semi/anti joins, so candidates are never collected."""
    out = candidates
    if "unhot" in rules:
        popular = (ratings.groupBy(item).agg(F.countDistinct(user).alias("_c"))
                          .where(F.col("_c") > min_raters).select(item))
        out = out.join(popular, item, "left_semi")
    if "rated" in rules:
        out = out.join(ratings.select(user, item), [user, item], "left_anti")
    return out


def distinct_values(dfs, cols) -> DataFrame:
    """(column, value): the union of each column's distinct values across frames
    (splits or chunks), values as strings."""
    parts = [df.select(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
             for df in dfs for c in cols if c in df.columns]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("value").isNotNull()).distinct()


def recommend_predicted(ratings: DataFrame, predictor, rules=("unhot", "rated"), n: int = 20,
                        min_raters: int = 10, user: str = "user_id", item: str = "item_id") -> DataFrame:
    """Top n items per user by a predictor's ``prediction`` after the candidate rules;
    ``predictor(ratings)`` returns (user, item, prediction) rows."""
    from sparkrec.functions.rounding import quantize

    preds = filter_candidates(predictor(ratings), ratings, rules, min_raters, user, item)
    top = top_k(preds, user, [quantize("prediction").desc(), F.col(item).asc()], n)
    return top.select(user, item, "prediction", F.col("rank").cast("int"))
