"""Current-rating table maintained from the rating feed as it arrives.

The feed is read as a file stream in arrival order.  Exact redeliveries are
removed with streaming ``dropDuplicates`` on the full version key (user, item,
ts, rating, ingest_ts).  There is no watermark, so a row counts however late it
arrives; keep the state in RocksDB, which holds it on disk.  A streaming
aggregation per (user, item) keeps the latest version by (ts, ingest_ts,
rating), the number of distinct versions and the first ts, so an older event
that arrives after a newer one never overwrites it.

The table is keyed by (user, item): every key has a bucket, and each micro-batch merges
its changed keys into the buckets they fall in and stores those anew (see ``versions``).
Readers (``read_current``) need no sorting out of versions by key, and a restart resumes
from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.streaming.versions import is_stored, read_version, store_version

RATING_EVENT_SCHEMA = ("user_id bigint, item_id bigint, rating double, ts timestamp, "
                       "ingest_ts timestamp, source string")
RATING_COLUMNS = "user_id bigint, item_id bigint, rating double, ts timestamp, updates bigint, first_ts timestamp"


def upsert_stream(events: DataFrame) -> DataFrame:
    """Streaming aggregate of the current rating per (user, item)."""
    versions = (events.where(F.col("rating").isNotNull())
                      .dropDuplicates(["user_id", "item_id", "ts", "rating", "ingest_ts"]))
    latest = F.max(F.struct(F.col("ts"), F.col("ingest_ts"), F.col("rating"))).alias("_cur")
    return (versions.groupBy("user_id", "item_id")
                    .agg(latest, F.count(F.lit(1)).alias("updates"), F.min("ts").alias("first_ts"))
                    .select("user_id", "item_id", F.col("_cur.rating").alias("rating"),
                            F.col("_cur.ts").alias("ts"), "updates", "first_ts"))


BUCKETS = 64


def merge_ratings(table_dir: str, changed: DataFrame, batch_id: int) -> None:
    """Replace the rows of ``changed`` in the table's buckets by key."""
    spark = changed.sparkSession
    if is_stored(spark, table_dir, batch_id):
        return
    bucket = F.pmod(F.xxhash64("user_id", "item_id"), F.lit(BUCKETS)).cast("int")
    changed = changed.withColumn("bucket", bucket).persist()
    touched = [r["bucket"] for r in changed.select("bucket").distinct().collect()]
    if touched:
        old = read_version(spark, table_dir, RATING_COLUMNS, touched).join(changed, ["user_id", "item_id"], "left_anti")
        merged = changed.unionByName(old.withColumn("bucket", bucket))
        store_version(merged.repartition("bucket"), table_dir, batch_id, touched)
    changed.unpersist()


def start_rating_upsert(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str,
                        files_per_batch: int = 1, available_now: bool = True):
    """Start the upsert query over Parquet files arriving in ``source_dir``."""
    events = (spark.readStream.schema(RATING_EVENT_SCHEMA)
                   .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_ratings(table_dir, batch, batch_id)

    writer = (upsert_stream(events).writeStream.outputMode("update").foreachBatch(merge)
                                   .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored table, one row per (user, item); empty before the first batch."""
    return read_version(spark, table_dir, RATING_COLUMNS)
