"""Arm statistics maintained from the reward stream, with per-batch arm selection.

Rewards are read as a file stream in arrival order.  ``dropDuplicates`` on the event id
counts each event once, whenever it is delivered again.  There is no watermark, so late rows count however late they
are; keep the state in RocksDB, which holds it on disk.  Rows whose reward was lost are dropped.  The statistics
are a streaming aggregation per (context, arm); the table is two numbers per
pair, so every batch writes the complete snapshot under its batch id and
publishes the UCB choice per context computed from it.  Replaying a batch
rewrites identical rows, and a restart resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.operators import bandits

BANDIT_SCHEMA = ("event_id bigint, ts timestamp, arrival_ts timestamp, context_id int, "
                 "arm_id int, reward int")


def arm_stream(events: DataFrame) -> DataFrame:
    rows = (events.dropDuplicates(["event_id"])
                  .where(F.col("reward").isNotNull()))
    return rows.groupBy("context_id", "arm_id").agg(F.count(F.lit(1)).alias("pulls"),
                                                     F.sum("reward").cast("long").alias("reward_sum"))


def start_arm_statistics(spark: SparkSession, source_dir: str, stats_dir: str, choice_dir: str,
                         checkpoint: str, files_per_batch: int = 1, available_now: bool = True):
    events = (spark.readStream.schema(BANDIT_SCHEMA)
                   .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))

    def publish(batch: DataFrame, batch_id: int) -> None:
        stats = batch.select("context_id", "arm_id", "pulls", "reward_sum",
                             (F.col("reward_sum") / F.col("pulls")).alias("mean")).persist()
        stats.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(stats_dir)
        choice = bandits.ucb_select(stats)
        choice.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(choice_dir)
        stats.unpersist()

    writer = (arm_stream(events).writeStream.outputMode("complete").foreachBatch(publish)
                                .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the latest batch in a snapshot folder."""
    t = spark.read.parquet(folder)
    last = t.agg(F.max("batch_id")).first()[0]
    return t.where(F.col("batch_id") == last).drop("batch_id").dropDuplicates()
