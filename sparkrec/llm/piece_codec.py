"""SentencePiece encoding and decoding by suffix-array matching.

For byte-pair models with byte fallback.  A merge never joins the end of a word to the
space after it, so a text is encoded word by word and every distinct word once.  The
new words of a batch are concatenated and indexed with a suffix array; a binary search
for every piece of the vocabulary gives the range of places where it occurs.  Each
occurrence is an edge from its first to its last character.  Edges are sorted by
position and relaxed from left to right, in all words at once: the piece that ends at a position is the one
that merging would keep apart from the piece before it.  Exactly one is.

Results: a null or empty text has no pieces; characters outside the vocabulary become
byte pieces; ``decode`` gives back every text that has no U+2581, which stands for a
space; an empty table gives an empty table.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from sparkrec.llm.frames import carried, restored
from sparkrec.llm.suffixes import suffix_array, words_at

SPACE = "▁"
#: Stand for a word's start and for a character outside the vocabulary, in place of a piece id.
START, UNKNOWN = -1, -3
CACHED_WORDS = 600_000
CACHED_PAIRS = 4_000_000
#: New words are indexed together; that takes memory in proportion to their number.
LEARNED_AT_ONCE = 40_000
SLICE_CHARS = 2 << 20
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class PieceCodec:
    """Encoder and decoder for one model file."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        self.bytes_from = next(i for i in ids if model.is_byte(i))
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.id_of = {model.id_to_piece(i): i for i in plain}
        self.score = {model.id_to_piece(i): model.get_score(i) for i in plain}
        self.piece_of = {i: p for p, i in self.id_of.items()}
        raw = {i: p.replace(SPACE, " ").encode() for p, i in self.id_of.items()}
        raw |= {self.bytes_from + b: bytes([b]) for b in range(256)}
        self.raw = [raw.get(i, b"") for i in ids]
        self.words: dict[str, bytes] = {}
        self._pairs, self._apart = np.array([-1]), np.array([False])
        self._new_pairs: dict[int, bool] = {}
        pieces = sorted(self.id_of, key=str.encode)
        self._pieces = [p.encode() for p in pieces]
        self._sizes = np.array([len(p) for p in self._pieces])
        self._piece_ids = np.array([self.id_of[p] for p in pieces])

    def merged(self, text: str) -> list[str]:
        """Byte-pair merging: always the best-scored neighbours, the leftmost of equals."""
        parts, score = list(text), self.score.get
        scores = [score(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > -np.inf:
            i = scores.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del scores[i]
            for j in (i - 1, i):
                if 0 <= j < len(scores):
                    scores[j] = score(parts[j] + parts[j + 1], -np.inf)
        return parts

    def apart(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Whether merging the text of two pieces gives those two again; ``before`` is -1 at a word's start."""
        pairs = (before + 1) * len(self.raw) + after
        at = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        out = self._apart[at]
        new = np.flatnonzero(self._pairs[at] != pairs)
        for i, pair in zip(new.tolist(), pairs[new].tolist()):
            known = self._new_pairs.get(pair)
            if known is None:
                a, b = divmod(pair, len(self.raw))
                both = [self.piece_of[x] for x in (a - 1, b) if x >= 0]
                known = self._new_pairs[pair] = self.merged("".join(both)) == both
            out[i] = known
        return out

    def _keep_pairs(self) -> None:
        """Sort the pairs met since the last call in among the known ones."""
        if len(self._pairs) >= CACHED_PAIRS:
            self._pairs, self._apart = self._pairs[:1], self._apart[:1]
        pairs = np.fromiter(self._new_pairs, np.int64, len(self._new_pairs))
        apart = np.fromiter(self._new_pairs.values(), bool, len(pairs))
        order = np.argsort(pairs)
        at = np.searchsorted(self._pairs, pairs[order])
        self._pairs, self._apart = np.insert(self._pairs, at, pairs[order]), np.insert(self._apart, at, apart[order])
        self._new_pairs.clear()

    def occurrences(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``data`` where each vocabulary piece starts, and the pieces' ids."""
        order = suffix_array(data)
        longest = -(-max(map(len, self._pieces)) // 8)
        padded = np.concatenate([data, np.zeros(8 * longest + 8, np.uint8)])
        word = words_at(padded)
        piece = np.frombuffer(b"".join(p.ljust(8 * longest, b"\0") for p in self._pieces), ">u8").reshape(-1, longest)
        left = np.clip(self._sizes[:, None] - 8 * np.arange(longest), 0, 8).astype(np.uint64)
        # most pieces are short: later bytes are compared for the longer ones only
        longer = [np.flatnonzero(self._sizes > 8 * k) for k in range(longest)]
        mask = np.where(left == 0, np.uint64(0), ~np.uint64(0) << (np.uint64(64) - np.maximum(left, 1) * np.uint64(8)))

        def bound(after: bool) -> np.ndarray:
            lo, hi = np.zeros(len(piece), np.int64), np.full(len(piece), len(order))
            while (open_ := lo < hi).any():
                mid = (lo + hi) // 2
                at = order[np.minimum(mid, len(order) - 1)]
                less, same = np.zeros(len(piece), bool), np.ones(len(piece), bool)
                for k, some in enumerate(longer):
                    here = word[at[some] + 8 * k] & mask[some, k]
                    less[some] |= same[some] & (here < piece[some, k])
                    same[some] &= here == piece[some, k]
                go = open_ & (less | same & after)
                lo, hi = np.where(go, mid + 1, lo), np.where(open_ & ~go, mid, hi)
            return lo

        first, last = bound(False), bound(True)
        count = last - first
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return order[np.repeat(first, count) + nth], np.repeat(np.arange(len(count)), count)

    def learn(self, words: list[str]) -> None:
        """Encode new words together and remember them."""
        data = np.frombuffer("\0".join([*words, ""]).encode(), np.uint8)
        length = np.array([len(w.encode()) for w in words])
        begin = np.cumsum(length + 1) - length - 1
        place = np.arange(len(data)) - np.repeat(begin, length + 1)
        at, piece = self.occurrences(data)
        end = at + self._sizes[piece]
        order = np.argsort(place[end], kind="stable")
        at, end, ids = at[order], end[order], self._piece_ids[piece[order]]

        # Where no piece ends, the last character becomes byte pieces and a new run starts after it.
        last = np.full(len(data), UNKNOWN)
        last[begin] = START
        char = np.where(data & 0xC0 != 0x80, np.arange(len(data)), 0)
        back = np.append(0, np.maximum.accumulate(char)[:-1])
        stops = np.cumsum(np.bincount(place[end]))
        for a, b in zip(stops[:-1].tolist(), stops[1:].tolist()):
            if a < b:
                fits = a + np.flatnonzero(self.apart(np.maximum(last[at[a:b]], START), ids[a:b]))
                last[end[fits]], back[end[fits]] = ids[fits], at[fits]
        self._keep_pairs()

        kept = np.zeros(len(data), bool)
        here, first = begin + length, begin
        while len(here):
            kept[here] = True
            here = back[here]
            more = here > first
            here, first = here[more], first[more]
        unknown = np.flatnonzero(kept & (last == UNKNOWN))
        for n in range(4):
            byte = (unknown - n)[unknown - n > back[unknown]]
            kept[byte], last[byte] = True, self.bytes_from + data[byte - 1]
        found = last[kept].astype("<i4").tobytes()
        stops = [0, *(4 * np.cumsum(kept)[begin + length]).tolist()]
        self.words.update(zip(words, [found[a:b] for a, b in zip(stops, stops[1:])]))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text."""
        split = [_WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.words) >= CACHED_WORDS:
            self.words.clear()
        new = list(set().union(*split).difference(self.words))
        for at in range(0, len(new), LEARNED_AT_ONCE):
            self.learn(new[at:at + LEARNED_AT_ONCE])
        return [np.frombuffer(b"".join(map(self.words.__getitem__, s)), "<i4") for s in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join([self.raw[i] for i in ids.tolist()]).decode(errors="replace")[1:]


def _slices(texts: pa.Array) -> Iterator[list[str]]:
    """Texts in runs of bounded total length."""
    run, size = [], 0
    for t in texts:
        run.append(t.as_py() or "")
        size += len(run[-1])
        if size >= SLICE_CHARS:
            yield run
            run, size = [], 0
    if run:
        yield run


@lru_cache(maxsize=1)
def codec(path: str) -> PieceCodec:
    """The codec of a model file; tasks that follow each other in one Python worker share it."""
    return PieceCodec(path)


def model_path(path: str | None = None) -> str:
    """``path``, or ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_pieces(df: DataFrame, model: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``df`` without ``text_col``, plus ``pieces``, the text's piece ids."""
    rows, path = carried(df, id_col, text_col, "string"), model_path(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at = 0
            for texts in _slices(b["_text"]):
                ids = codec(path).encode(texts)
                part = b.slice(at, len(texts))
                yield pa.RecordBatch.from_arrays([part["_id"], part["_rest"], pa.array(ids, pa.list_(pa.int32()))],
                                                 ["_id", "_rest", "pieces"])
                at += len(texts)

    schema = StructType([rows.schema["_id"], rows.schema["_rest"], StructField("pieces", ArrayType(IntegerType()))])
    return restored(rows.mapInArrow(encode, schema), id_col)


def decode_pieces(df: DataFrame, model: str | None = None, pieces_col: str = "pieces") -> DataFrame:
    """``df`` plus ``decoded``, the text of the ids in ``pieces_col``."""
    path = model_path(model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [codec(path).decode(ids.values.to_numpy()) if ids.is_valid else None for ids in b[pieces_col]]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(texts, pa.string())], [*b.schema.names, "decoded"])

    return df.mapInArrow(decode, StructType([*df.schema, StructField("decoded", StringType())]))
