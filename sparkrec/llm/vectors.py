"""Reading vectors for the operators that compare them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(df: DataFrame, vector_col: str) -> tuple[DataFrame, list[int]]:
    """Rows whose ``vector_col`` can be compared, as array<double>, and the lengths that occur.

    Left out: null and all-zero vectors, and those with a null, NaN or infinite component.
    """
    v = F.col(vector_col)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = df.withColumn(vector_col, v.cast("array<double>")).where(finite & F.exists(v, lambda x: x != 0))
    return rows, sorted(r["n"] for r in rows.select(F.size(v).alias("n")).distinct().collect())


def matrix(column: pa.ChunkedArray | pa.Array, length: int) -> np.ndarray:
    """A list column as one row per vector."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(float, copy=False).reshape(-1, length)


def scaled(v: np.ndarray) -> np.ndarray:
    """Vectors with a largest component near 1, so that their squares neither overflow nor vanish;
    powers of two leave every digit as it is."""
    _, exponent = np.frexp(np.abs(v).max(1, initial=0))
    return np.ldexp(v, -exponent[:, None])
