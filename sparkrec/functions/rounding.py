"""Explicit rounding modes.

Spark's ``round`` rounds half away from zero and ``bround`` half to even.  The
helpers name the mode so each operator says which one its definition uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Similarities are quantised to this many units per 1.0 before ranking, so that
# ties do not depend on floating-point summation order.
QUANT = 1_000_000_000


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round_half_even(col, scale: int = 0) -> Column:
    return F.bround(_c(col), scale)


def round_half_away(col, scale: int = 0) -> Column:
    return F.round(_c(col), scale)


def quantize(col) -> Column:
    """Integer units of 1e-9, rounded half up: ``floor(x * 1e9 + 0.5)``."""
    return F.floor(_c(col) * F.lit(float(QUANT)) + F.lit(0.5)).cast("long")
