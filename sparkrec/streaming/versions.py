"""Stored tables that a stream renews, one version per batch.

The rows of a version go to a new folder of their own.  Only when they are complete does
the table's log name that folder, for every bucket of the table that it replaces.  So a
batch that was stopped halfway leaves nothing that readers see and is written again when
the stream replays it, and a batch in the log is not repeated.  Folders of earlier
versions stay until whoever runs the table removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_COLUMNS = "batch_id bigint, bucket int, folder string"


def _log(spark: SparkSession, table_dir: str) -> DataFrame:
    try:
        return spark.read.schema(LOG_COLUMNS).parquet(f"{table_dir}/log")
    except AnalysisException:
        return spark.createDataFrame([], LOG_COLUMNS)


def is_stored(spark: SparkSession, table_dir: str, batch_id: int) -> bool:
    """Whether a batch's version is complete."""
    return not _log(spark, table_dir).where(F.col("batch_id") == batch_id).isEmpty()


def store_version(rows: DataFrame, table_dir: str, batch_id: int, buckets: Iterable[int] | None = None) -> None:
    """Store ``rows`` as the table's content from this batch on, or as that of ``buckets``, told by column ``bucket``."""
    folder, spark = f"batch-{batch_id}-{uuid.uuid4().hex[:12]}", rows.sparkSession
    writer = rows.write if buckets is None else rows.write.partitionBy("bucket")
    writer.parquet(f"{table_dir}/{folder}")
    named = [(batch_id, 0, folder)] if buckets is None else [(batch_id, b, f"{folder}/bucket={b}") for b in buckets]
    spark.createDataFrame(named, LOG_COLUMNS).coalesce(1).write.mode("append").parquet(f"{table_dir}/log")


def read_version(spark: SparkSession, table_dir: str, columns: str, buckets: Iterable[int] | None = None) -> DataFrame:
    """The table's rows now, or those of ``buckets``; empty before the first version."""
    log = _log(spark, table_dir)
    if buckets is not None:
        log = log.where(F.col("bucket").isin(list(buckets)))
    newest = log.groupBy("bucket").agg(F.max_by("folder", "batch_id").alias("folder")).collect()
    if not newest:
        return spark.createDataFrame([], columns)
    return spark.read.schema(columns).parquet(*(f"{table_dir}/{r['folder']}" for r in newest))
