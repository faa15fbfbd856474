"""Pack tokenized documents into as few fixed-length sequences as possible.

``document_pieces`` turns every document into token ids followed by an end token and
cuts those longer than a sequence.  ``pack`` then gives every piece a sequence and a
place in it.

Packing needs only how many pieces have each length, a table of at most
``capacity`` counts whatever the number of documents.  ``fillings`` solves it by bin
completion: take the longest piece left, look for the best filling of the space beside
it, and use that filling as often as the counts allow.  Pieces are numbered within
their length and so find their sequence by their number.

Results: a null or empty text is the end token alone; an empty table gives an empty
table; repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkrec.session import cut_lineage

CACHED_WORDS = 500_000
SEARCH_STEPS = 2_000

_LETTERS, _DIGITS = "a-zªµºß-öø-ÿ", "0-9²³¹¼-¾"
_SPACES = "\\x09-\\x0d \\x85\\xa0"
#: Words of the tokenizer's own splitting rule, for lower-case text up to U+00FF.
_WORDS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_DIGITS}]|[^{_SPACES}{_LETTERS}{_DIGITS}]+")


def _byte_symbols() -> dict[int, str]:
    """The printable character that byte-level vocabularies use for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordIds(dict):
    """Token ids of lower-case words as little-endian 32-bit numbers, remembered by word."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.symbols = self.tokenizer.model, _byte_symbols()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        shown = word.encode().decode("latin-1").translate(self.symbols)
        ids = np.array([t.id for t in self.model.tokenize(shown)], "<u4").tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Exactly the ids the tokenizer gives for ``text``.

        Text up to U+00FF without special-token markup is split here and encoded word by
        word, which is many times faster; the tokenizer itself takes all other text.
        """
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            plain = False
        else:
            plain = "<|" not in text
        if plain:
            return b"".join([self[w] for w in _WORDS.findall(text.lower())])
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The encoder of a vocabulary file; tasks that follow each other in one Python worker share it."""
    return WordIds(path)


def document_pieces(df: DataFrame, capacity: int = 4096, tokenizer: str | None = None, end_id: int = 1,
                    id_col: str = "doc_id", text_col: str = "text", with_tokens: bool = True) -> DataFrame:
    """One row per piece: id, ``piece`` from 0, ``start``, ``length``, ``ids_crc32`` and,
    if asked for, the token ids as ``tokens``.

    ``tokenizer`` is a lower-casing byte-level vocabulary file; by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(path)
        for batch in batches:
            rows = []
            for i, text in zip(batch["id"].to_pylist(), batch["text"]):
                ids = words.encode(text.as_py() or "") + end
                for n, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((i, n, at // 4, len(part) // 4, zlib.crc32(part),
                                 *([np.frombuffer(part, "<u4").astype(np.int32)] if with_tokens else [])))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            names = ["id", "piece", "start", "length", "ids_crc32", "tokens"][:5 + with_tokens]
            columns = zip(*rows) if rows else [[] for _ in names]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    schema = "id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    out = (df.select(df[id_col].cast("bigint").alias("id"), df[text_col].cast("string").alias("text"))
             .mapInArrow(cut, schema + ", tokens array<int>" * with_tokens))
    return out.withColumnRenamed("id", id_col)


def best_filling(space: int, lengths: list[int], left: dict[int, int]) -> list[int]:
    """Lengths, longest first, that leave the least of ``space`` empty.

    The first descent is best fit: always the longest piece that fits.  It is kept as
    incumbent while other fillings are tried in falling order, so a filling is seen
    before those it dominates (the same space in shorter pieces).  A branch ends when
    even all it can still hold would leave as much space as the incumbent does.  After
    ``SEARCH_STEPS`` steps the incumbent stands.
    """
    best: list[int] = []
    waste, steps = space, 0
    held = [0, *accumulate(left[x] * x for x in lengths)]
    stack = [(space, len(lengths), [])]
    while stack and waste and steps < SEARCH_STEPS:
        free, upto, chosen = stack.pop()
        steps += 1
        if free < waste:
            waste, best = free, chosen
        at = min(upto, bisect_right(lengths, free)) - 1
        while at >= 0 and chosen.count(lengths[at]) >= left[lengths[at]]:
            at -= 1
        if at < 0 or free - held[at + 1] >= waste:
            continue
        stack.append((free, at, chosen))
        stack.append((free - lengths[at], at + 1, [*chosen, lengths[at]]))
    return best


def fillings(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Sequences for so many pieces of each length: (number of sequences, lengths in each)."""
    left = {k: n for k, n in counts.items() if n}
    lengths = sorted(left)
    out = []
    while lengths:
        longest = lengths[-1]
        left[longest] -= 1
        chosen = [longest, *best_filling(capacity - longest, lengths, left)]
        left[longest] += 1
        need = {x: chosen.count(x) for x in chosen}
        times = min(left[x] // n for x, n in need.items())
        out.append((times, chosen))
        for x, n in need.items():
            left[x] -= n * times
            if not left[x]:
                del left[x]
                lengths.remove(x)
    return out


def _numbered(pieces: DataFrame, order: list[str]) -> DataFrame:
    """Add ``_nth``, a number from 0 within each length, without gathering a length in one task."""
    blocks = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    p = pieces.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    own = Window.partitionBy("_block", "length").orderBy(*order)
    before = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (p.groupBy("_block", "length").agg(F.count(F.lit(1)).alias("_n"))
                .select("_block", "length", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    return (p.withColumn("_own", F.row_number().over(own)).join(offsets, ["_block", "length"])
             .withColumn("_nth", F.col("_before") + F.col("_own") - 1).drop("_block", "_own", "_before"))


def pack(pieces: DataFrame, capacity: int = 4096, id_col: str = "doc_id") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``length`` from 1 to ``capacity``."""
    pieces = cut_lineage(pieces)
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    slots: dict[int, list[tuple[int, int, int, list[int]]]] = {}
    used, base = dict.fromkeys(counts, 0), 0
    for times, chosen in fillings(counts, capacity):
        places: dict[int, list[int]] = {}
        at = 0
        for x in chosen:
            places.setdefault(x, []).append(at)
            at += x
        for x, offsets in places.items():
            slots.setdefault(x, []).append((used[x], len(offsets), base, offsets))
            used[x] += times * len(offsets)
        base += times
    flat = [(x, *s) for x in sorted(slots) for s in slots[x]]
    first = np.array([x * (1 << 48) + s for x, s, *_ in flat], np.int64)
    start, per, sequence = (np.array([f[i] for f in flat], np.int64) for i in (1, 2, 3))
    where = np.cumsum(per) - per
    offsets = np.array([o for f in flat for o in f[4]], np.int64)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            length, nth = (b[c].to_numpy(zero_copy_only=False) for c in ("length", "_nth"))
            slot = np.searchsorted(first, length * (1 << 48) + nth, side="right") - 1
            copy, own = np.divmod(nth - start[slot], per[slot])
            yield pa.RecordBatch.from_arrays(
                [*(b[c] for c in b.schema.names if c != "_nth"), pa.array(sequence[slot] + copy),
                 pa.array(offsets[where[slot] + own])],
                [*(c for c in b.schema.names if c != "_nth"), "sequence_id", "offset"])

    numbered = _numbered(pieces, [id_col, "piece"])
    schema = numbered.drop("_nth").schema.add("sequence_id", "long").add("offset", "long")
    first_columns = [id_col, "piece", "start", "length"]
    out = numbered.mapInArrow(place, schema)
    return out.select(*first_columns, *[c for c in out.columns if c not in first_columns])


def sequences(packed: DataFrame) -> DataFrame:
    """The finished sequences, at most ``capacity`` token ids each, of packed pieces with ``tokens``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "tokens")))
    return packed.groupBy("sequence_id").agg(F.flatten(parts.getField("tokens")).alias("tokens"))
