"""Session construction and lineage cutting.

Jobs read every setting from the session they are given.  ``build_session`` is a
convenience for scripts and tests: it pins the time zone to UTC (the Parquet
timestamps carry none), enables adaptive execution and leaves the web UI off.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def build_session(app: str = "sparkrec", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession configured for these jobs."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, if any.

    ``spark.checkpoint.dir`` is honoured even when the SparkContext was created
    without it, so a cluster that only sets the SQL conf still gets reliable
    checkpoints.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if not conf_dir:
        try:
            conf_dir = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            conf_dir = None
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return conf_dir
    return None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably and drop its lineage.

    Uses ``DataFrame.checkpoint`` into the session's checkpoint folder, which
    survives executor loss.  Without a configured folder the frame is only
    persisted (recomputable from lineage) and a warning is logged.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark):
        return df.checkpoint(eager=True)
    log.warning("spark.checkpoint.dir is not set; iterative plan keeps its lineage")
    return df.persist()


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for a table this run writes, under the checkpoint folder.

    Each call returns a new, not yet existing path, so a job never overwrites or
    removes anything it did not create in the same run.
    """
    import uuid

    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; this job stores tables in that shared folder")
    return f"{base.rstrip('/')}/sparkrec-tables/{name}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new folder and return the stored table."""
    w = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    return df.sparkSession.read.format(fmt).load(path)
