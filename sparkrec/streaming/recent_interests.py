"""Interest profiles over the last days, kept up to date as ratings arrive.

Two tables are stored (see ``versions``): the current ratings that are recent enough to
count, and the profiles made from them.  Each batch merges its ratings into the first,
drops what has become too old by the newest rating's time, and derives the profiles
anew, so old ratings also leave the profiles of users who rate nothing new.

A rating that was dropped never has to come back: time only advances, and an older
version of it that arrives late is older still.  So a batch costs a pass over the last
days, not over the history, and no stream state is kept beside the tables.  Merging
takes the latest version, so repeated and late rows change nothing they should not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkrec.functions.ranking import top_k
from sparkrec.operators.joins import salted_join
from sparkrec.streaming.rating_upsert import RATING_EVENT_SCHEMA
from sparkrec.streaming.versions import is_stored, read_version, store_version

RECENT_COLUMNS = "user_id bigint, item_id bigint, ts timestamp, ingest_ts timestamp, rating double"
PROFILE_COLUMNS = "user_id bigint, days int, term string, weight double"
DAYS = (1, 3, 7)
DAY_MICROS = 24 * 3600 * 1_000_000


def recent_ratings(versions: DataFrame, days: int) -> DataFrame:
    """The latest version per (user, item), where it is less than ``days`` older than the newest of all."""
    latest = F.max(F.struct("ts", "ingest_ts", "rating")).alias("last")
    current = versions.where("rating is not null").groupBy("user_id", "item_id").agg(latest).select("user_id", "item_id", "last.*")
    newest = versions.where("rating is not null").agg(F.max("ts").alias("newest"))
    fresh = F.unix_micros("ts") > F.unix_micros("newest") - days * DAY_MICROS
    return current.join(F.broadcast(newest), fresh).drop("newest")


def interest_profiles(current: DataFrame, terms: DataFrame, days: Sequence[int] = DAYS, n: int = 50) -> DataFrame:
    """Per user and number of days: the ``n`` terms that most recently rated items carry,
    divided by the largest count and rounded half to even to four decimals."""
    newest = current.agg(F.max("ts").alias("newest"))
    age = current.join(F.broadcast(newest)).select(
        "user_id", "item_id", (F.unix_micros("newest") - F.unix_micros("ts")).alias("age"))
    rated = salted_join(age, terms.select("item_id", "term"), "item_id", "user_id")
    counts = rated.groupBy("user_id", "term").agg(*(F.count_if(F.col("age") < d * DAY_MICROS).alias(f"within_{d}") for d in days))
    spans = F.inline(F.array(*(F.struct(F.lit(d).alias("days"), F.col(f"within_{d}").alias("items")) for d in days)))
    best = top_k(counts.select("user_id", "term", spans).where("items > 0"), ["user_id", "days"], [F.desc("items"), F.col("term")], n)
    largest = F.max("items").over(Window.partitionBy("user_id", "days"))
    return best.select("user_id", "days", "term", F.bround(F.col("items") / largest, 4).alias("weight"))


def merge_batch(events: DataFrame, batch_id: int, terms: DataFrame, table_dir: str, days: Sequence[int] = DAYS) -> None:
    """Bring both tables up to date with one batch of rating events; a repeated batch changes nothing."""
    spark, ratings_dir, profiles_dir = events.sparkSession, f"{table_dir}/ratings", f"{table_dir}/profiles"
    if not is_stored(spark, ratings_dir, batch_id):
        known = read_version(spark, ratings_dir, RECENT_COLUMNS)
        store_version(recent_ratings(known.unionByName(events.select(known.columns)), max(days)), ratings_dir, batch_id)
    if not is_stored(spark, profiles_dir, batch_id):
        current = read_version(spark, ratings_dir, RECENT_COLUMNS)
        store_version(interest_profiles(current, terms, days), profiles_dir, batch_id)


def start_recent_interests(spark: SparkSession, source_dir: str, terms: DataFrame, table_dir: str, checkpoint: str,
                           files_per_batch: int = 1, available_now: bool = True):
    """Start the query over rating files arriving in ``source_dir``; ``terms`` holds (item_id, term)."""
    events = spark.readStream.schema(RATING_EVENT_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    writer = (events.writeStream.foreachBatch(lambda batch, batch_id: merge_batch(batch, batch_id, terms, table_dir))
                    .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_profiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """The profiles now: user_id, days, term, weight."""
    return read_version(spark, f"{table_dir}/profiles", PROFILE_COLUMNS)
