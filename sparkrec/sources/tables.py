"""Loading the raw tables of the workload.

Every job takes a folder that holds one Parquet dataset per table
(``<folder>/<name>.parquet``).  Only the columns a job selects are read: Spark
prunes the others at the scan and pushes filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
