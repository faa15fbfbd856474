"""Score impressions with a saved click model as they arrive.

Each micro-batch is encoded and scored from the files that
``model_jobs.save_click_model`` stored, so a new process can go on, and appended to the output table with its batch id.  Scoring is
per row, so a replayed batch appends the same probabilities again and readers
keep one row per impression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.plans.model_jobs import click_scorer


def start_click_scoring(spark: SparkSession, source_dir: str, schema: str, model_dir: str, out_dir: str, checkpoint: str,
                        files_per_batch: int = 1, available_now: bool = True):
    scorer = click_scorer(spark, model_dir)
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
                   .parquet(source_dir))

    def score(batch: DataFrame, batch_id: int) -> None:
        out = scorer(batch.dropDuplicates(["imp_id"])).select("imp_id", "probability")
        out.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(out_dir)

    writer = stream.writeStream.foreachBatch(score).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    """One probability per impression (the latest batch that scored it)."""
    t = spark.read.parquet(out_dir)
    return t.groupBy("imp_id").agg(F.max_by("probability", "batch_id").alias("probability"))
