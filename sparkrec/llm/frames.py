"""Column handling shared by the operators: working columns beside a caller's own."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20


def carried(df: DataFrame, id_col: str, text_col: str, text_type: str = "binary") -> DataFrame:
    """``_id``, ``_text`` and all other columns as the struct ``_rest``.

    Working names cannot clash with a caller's columns, since those sit in the struct.
    """
    rest = [df[f"`{c}`"] for c in df.columns if c not in (id_col, text_col)]
    return df.select(df[f"`{id_col}`"].cast("bigint").alias("_id"), df[f"`{text_col}`"].cast(text_type).alias("_text"),
                     F.struct(*(rest or [F.lit(None).cast("int").alias("_none")])).alias("_rest"))


def restored(df: DataFrame, id_col: str, text_col: str | None = None) -> DataFrame:
    """The caller's columns again, then the result columns; a result column replaces a
    caller's column of the same name."""
    if "_text" in df.columns:
        df = df.withColumnRenamed("_text", text_col)
    results = [c for c in df.columns if c not in ("_id", "_rest")]
    rest = [f for f in df.schema["_rest"].dataType.names if f != "_none" and f not in results and f != id_col]
    return df.select(df["_id"].alias(id_col), *[df["_rest"].getField(f).alias(f) for f in rest], *results)


def document_blocks(df: DataFrame) -> tuple[DataFrame, int]:
    """Add ``_block``, a hash of the row; blocks hold about ``BLOCK_BYTES`` of text."""
    total = df.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    blocks = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), ceil(total / BLOCK_BYTES))
    key = F.when(F.col("_id").isNull(), F.xxhash64("_text")).otherwise(F.xxhash64("_id"))
    return df.withColumn("_block", F.pmod(key, F.lit(blocks)).cast("int")), blocks
