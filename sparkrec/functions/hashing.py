"""Seeded, partition-independent randomness.

``u01(seed, key)`` is the first eight hex digits of ``md5("seed|key")`` read as
an unsigned 32-bit integer and divided by 2**32.  It depends only on the seed and
the key, never on row order, partitioning or retries, and any SQL engine with
``md5`` can reproduce it.  ``stable_hash64`` is the faster xxhash64 variant for
places where no external engine has to agree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = 4294967296.0


def _key_text(*keys) -> Column:
    cols = [F.coalesce(F.col(k).cast("string") if isinstance(k, str) else k.cast("string"),
                       F.lit("")) for k in keys]
    return F.concat_ws("|", *cols)


def hash_u32(seed, *keys) -> Column:
    """Unsigned 32-bit integer from md5 of ``seed|key1|key2...``."""
    text = F.concat_ws("|", F.lit(str(seed)), _key_text(*keys))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def u01(seed, *keys) -> Column:
    """Seeded uniform in [0, 1) from the key columns."""
    return hash_u32(seed, *keys) / F.lit(TWO_32)


def stable_hash64(*cols) -> Column:
    """xxhash64 of the columns, stable across runs and partitionings."""
    return F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in cols])


def hash_bucket(col, buckets: int, seed: int = 0) -> Column:
    """Non-negative bucket in [0, buckets) from a stable hash of ``col``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.pmod(F.xxhash64(F.lit(seed), c), F.lit(buckets)).cast("int")
