"""Column-level helpers shared by the operators."""

from sparkrec.functions.hashing import u01, hash_bucket, stable_hash64
from sparkrec.functions.ranking import top_k, global_rank, dense_index
from sparkrec.functions.rounding import round_half_even, round_half_away, quantize

__all__ = [
    "u01", "hash_bucket", "stable_hash64",
    "top_k", "global_rank", "dense_index",
    "round_half_even", "round_half_away", "quantize",
]
