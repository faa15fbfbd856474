"""SimHash near-duplicates: groups of texts whose fingerprints differ in few bits.

A fingerprint has 64 bits; a bit is set when more than half of the text's word
shingles have it set in their hash.

Linked fingerprints are found without comparing pairs.  Each fingerprint is mapped to
32 counts, the set bits of its 2-bit segments.  The Manhattan distance of two such
vectors is at most the number of differing bits, so fingerprints within two bits
agree in all but two segments: cut into five groups of segments, at least three groups
are equal.  The ten choices of three groups are the cells of a grid.  Only
fingerprints that share a cell with another go on to the exact check: two fingerprints
differ in at most two bits if and only if they have a common neighbour one bit away.
At most 65 fingerprints can meet at such a neighbour, so no group grows with the data.

Results: a text without words has fingerprint zero and is linked like any other; a
null text counts as empty; a null id gets no component; an empty table gives an empty
table.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sparkrec.llm.components import connected_components
from sparkrec.llm.frames import carried, restored
from sparkrec.session import cut_lineage

SEED = 42
CHUNK = 1 << 18
EVEN_BITS = 0x5555555555555555
MAX_BITS = 2


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a UTF-8 text: A-Z in lower case, words split at ASCII white space."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    ends = ends[min(shingle, len(words)) - 1:]
    set_bits, n = np.zeros(64, np.int64), len(ends)
    for at in range(0, n, CHUNK):
        pairs = zip(starts[at:at + CHUNK].tolist(), ends[at:at + CHUNK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:z], SEED) for a, z in pairs], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += np.add.reduce(bits, axis=0, dtype=np.int32)
    return int(np.packbits(set_bits * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(df: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``_id``, the other columns as ``_rest``, and ``_print``, the fingerprint as a signed number."""
    rows = carried(df, id_col, text_col)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = [fingerprint(t.as_py() or b"", shingle) for t in b["_text"]]
            yield pa.RecordBatch.from_arrays([b["_id"], b["_rest"], pa.array(prints, pa.int64())],
                                             ["_id", "_rest", "_print"])

    return rows.mapInArrow(hashed, StructType([rows.schema["_id"], rows.schema["_rest"],
                                               StructField("_print", LongType())]))


def _segment_counts(bits: Column) -> Column:
    """Set bits of each 2-bit segment, in place: 0, 1 or 2."""
    low, high = bits.bitwiseAND(F.lit(EVEN_BITS)), F.shiftrightunsigned(bits, 1).bitwiseAND(F.lit(EVEN_BITS))
    return low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def near_links(prints: DataFrame, col: str = "_print") -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that join all within two differing bits."""
    spans = np.array_split(np.arange(32), 5)
    groups = [sum(3 << 2 * int(s) for s in span) for span in spans]
    masks = [_signed(sum(c)) for c in combinations(groups, 3)]
    counts = _segment_counts(F.col(col))
    cells = prints.select(col, F.posexplode(F.array(*[counts.bitwiseAND(F.lit(m)) for m in masks])).alias("part", "cell"))
    full = cells.groupBy("part", "cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    near = cells.join(full, ["part", "cell"], "left_semi").select(col).distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << i)) for i in range(64)])
    meet = near.select(col, F.explode(flips).alias("flip")).select(col, F.col(col).bitwiseXOR(F.col("flip")).alias("at"))
    return (meet.withColumn("first", F.min(col).over(Window.partitionBy("at")))
                .where(F.col("first") != F.col(col)).select(F.col("first").alias("a"), F.col(col).alias("b")).distinct())


def simhash_groups(df: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``df`` without ``text_col``, plus ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest id reachable over fingerprints at most ``max_bits`` apart (0 or 2)."""
    if max_bits not in (0, MAX_BITS):
        raise ValueError("max_bits must be 0 or 2")
    rows = cut_lineage(fingerprints(df, shingle, id_col, text_col))
    first = rows.where("_id is not null").groupBy("_print").agg(F.min("_id").alias("_first"))
    if max_bits:
        first = cut_lineage(first)
        parts = connected_components(near_links(first.select("_print")))
        groups = first.join(parts.withColumnRenamed("node", "_print"), "_print", "left")
        groups = groups.withColumn("component", F.coalesce("component", "_print"))
        least = groups.groupBy("component").agg(F.min("_first").alias("component_id"))
        first = groups.join(least, "component").select("_print", "component_id")
    else:
        first = first.withColumnRenamed("_first", "component_id")
    out = rows.join(first, "_print", "left").select(
        "_id", "_rest", F.lower(F.lpad(F.hex("_print"), 16, "0")).alias("fingerprint"),
        F.when(F.col("_id").isNotNull(), F.col("component_id")).alias("component_id"))
    return restored(out, id_col)
