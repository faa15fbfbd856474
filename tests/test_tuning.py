"""Cross-validation, parameter sweeps, the FM regressor and augmented factorisation."""

from __future__ import annotations
from pyspark.sql import functions as F


def _rows(spark):
    # made-up rows: the label follows x0 with some flips
    return spark.range(600).select(
        (F.col("id") % 7).cast("double").alias("x0"), (F.col("id") % 5).cast("double").alias("x1"),
        F.when(((F.col("id") % 7) > 3) != ((F.col("id") % 23) == 0), 1.0).otherwise(0.0).alias("label"),
        (F.col("id") % 3).cast("int").alias("fold"))


def test_ftrl_weights_follow_closed_form(spark):
    from sparkrec.operators.ftrl import _weight

    df = spark.createDataFrame([(0.0005, 4.0), (2.0, 4.0), (-3.0, 9.0)], "z double, n double")
    got = [r["w"] for r in df.select(_weight(2.0, 1.0, 0.001, 0.01).alias("w")).collect()]
    assert got[0] == 0.0
    assert abs(got[1] - (-(2.0 - 0.001) / ((1.0 + 2.0) / 2.0 + 0.01))) < 1e-12
    assert abs(got[2] - (-(-3.0 + 0.001) / ((1.0 + 3.0) / 2.0 + 0.01))) < 1e-12
