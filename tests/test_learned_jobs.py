"""What the jobs over parameter tables promise, on the small tables."""

from __future__ import annotations

from math import log

import pytest

from sparkrec.operators import encoding


def test_missing_counters_are_scaled_to_zero(spark):
    df = spark.createDataFrame([(None,), (2,), (7,), (50,)], "i1 long")
    got = [r[0] for r in df.select(encoding.clipped_scaled("i1", 2, 12)).collect()]
    assert got == [0.0, 0.0, 0.5, 1.0]
