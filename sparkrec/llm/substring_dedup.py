"""Remove byte strings that already occur in an earlier document.

A byte is removed when it lies in a string of ``min_bytes`` bytes that also
starts in a document with a smaller id.  Matches never cross documents and are
judged on the input texts, not on what is left of them.

How the work is split
---------------------
Every window of ``min_bytes`` bytes owns one *anchor*: the ``GRAM``-byte string in
it with the smallest hash (the leftmost, if it repeats).  Equal windows have equal
anchors, so windows can be dealt out to shards by anchor and every match is still
found.  Consecutive windows with one anchor travel together as a *unit*, a string
of at most ``2 * min_bytes`` bytes.

1. Blocks of documents report the hashes of their anchors; shards return those
   that more than one document holds.  Text that nobody shares goes no further.
2. Blocks send the units of shared anchors to the anchor's shard, each distinct
   unit once.  Units of very common anchors are cut into single windows and dealt
   by their own content, so that no shard receives a whole common passage's
   surroundings.
3. Each shard builds a suffix array of the windows in its units, sorted as far as a
   window reaches.  Equal windows are neighbours there, which gives the first document
   that holds each.
4. Blocks merge the removed ranges of their documents.  Lookups between shards and
   blocks are binary searches in sorted hash lists.

Results: a null text counts as empty; texts below ``min_bytes`` bytes lose nothing;
repeated rows with the same id do not remove each other; an empty table gives an
empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from sparkrec.llm.frames import carried, document_blocks, restored
from sparkrec.llm.suffixes import window_suffixes, words_at

GRAM = 16
#: Arrays of this many numbers stay in a processor's cache.
SLICE_BYTES = 1 << 17
SECTIONS = 16
COMMON_ANCHOR_DOCS = 256

#: Anchor hashes keep their first 40 bits, enough to tell the anchors of a shard apart.
HASH_BITS = ~np.uint64((1 << 24) - 1)
_INDEX_BITS = np.uint64(28)
_INDEX = np.uint64((1 << 28) - 1)


def _mix(h: np.ndarray, factor: int) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(factor)
    return h ^ (h >> np.uint64(29))


def anchor_units(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Units of the texts ``data[offsets[i]:offsets[i + 1]]``: anchor hash, text index,
    first window and number of windows, positions counted in ``data``."""
    empty = np.zeros(0, np.int64)
    n = len(data) - size + 1
    if n <= 0:
        return empty.astype(np.uint64), empty, empty, empty
    word = words_at(data)
    grams = len(data) - GRAM + 1
    h = _mix(word[:grams] * np.uint64(0x9E3779B97F4A7C15) + word[8:8 + grams], 0xD6E8FEB86659FD93)
    del word
    key = ((h >> _INDEX_BITS) << _INDEX_BITS) | np.arange(grams, dtype=np.uint64)
    width, span = size - GRAM + 1, 1
    while span * 2 <= width:
        key = np.minimum(key[:-span], key[span:])
        span *= 2
    if span < width:
        key = np.minimum(key[:n], key[width - span:width - span + n])
    anchor = (key & _INDEX).astype(np.int64)
    inside = np.arange(size, n + size) <= np.repeat(offsets[1:], np.diff(offsets))[:n]
    first = inside.copy()
    first[1:] &= ~inside[:-1] | (anchor[1:] != anchor[:-1])
    at = np.flatnonzero(first)
    last = inside.copy()
    last[:-1] &= ~inside[1:] | (anchor[1:] != anchor[:-1])
    text = np.searchsorted(offsets, at, side="right") - 1
    return _mix(h[anchor[at]], 0xA0761D6478BD642F) & HASH_BITS, text, at, np.flatnonzero(last) - at + 1


def _squeezed(values: np.ndarray, rising: bool = False) -> bytes:
    """Whole numbers, stored as all their first bytes, all their second bytes and so on; of
    mostly ``rising`` ones, the differences."""
    values = np.asarray(values, np.int64)
    values = np.diff(values, prepend=0) if rising else np.ascontiguousarray(values)
    return zstandard.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _numbers(raw: bytes, rising: bool = False) -> np.ndarray:
    columns = np.frombuffer(zstandard.decompress(raw), np.uint8).reshape(8, -1)
    values = np.ascontiguousarray(columns.T).view(np.int64).ravel()
    return np.cumsum(values) if rising else values


def _packed(hashes: np.ndarray) -> bytes:
    """The bits in use of sorted hashes."""
    return _squeezed(hashes >> np.uint64(24), rising=True)


def _unpacked(raw: bytes) -> np.ndarray:
    return _numbers(raw, rising=True).astype(np.uint64) << np.uint64(24)


def _nth(counts: np.ndarray) -> np.ndarray:
    """0 to n - 1 for every n of ``counts``."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _slices(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts in slices of bounded length: bytes, offsets, row of each text and the
    place of its first byte in the row.  Slices of one long text overlap by
    ``size - 1`` bytes, so each window lies in exactly one."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if pa.types.is_large_binary(texts.type) else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + SLICE_BYTES, side="right")) - 1)
        lo, hi = offsets[i], offsets[j]
        if j == i + 1:
            for a in range(lo, max(hi - size + 1, lo + 1), SLICE_BYTES):
                b = min(hi, a + SLICE_BYTES + size - 1)
                yield data[a:b], np.array([0, b - a]), np.array([i]), np.array([a - lo])
        else:
            yield data[lo:hi], offsets[i:j + 1] - lo, np.arange(i, j), np.zeros(j - i, np.int64)
        i = j


def _binary(column: pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks().cast(pa.large_binary()).fill_null(b"")


def _pieces(sorted_hashes: np.ndarray, shards: int) -> np.ndarray:
    """Cuts of a sorted hash list at the borders of equal hash ranges."""
    borders = [(i << 64) // shards for i in range(1, shards)]
    return np.concatenate([[0], np.searchsorted(sorted_hashes, np.array(borders, np.uint64)), [len(sorted_hashes)]])


def _anchors(table: pa.Table, shards: int, size: int) -> pa.Table:
    """Per shard, the block's distinct anchor hashes and how many documents hold each."""
    texts = _binary(table["_text"])
    hashes, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for data, offsets, row, _ in _slices(texts, size):
        h, text, _, _ = anchor_units(data, offsets, size)
        hashes.append(h)
        rows.append(row[text])
    h, row = np.concatenate(hashes), np.concatenate(rows)
    order = np.argsort(h, kind="stable")
    h, row = h[order], row[order]
    new = np.ones(len(h), bool)
    new[1:] = h[1:] != h[:-1]
    per_text = new.copy()
    per_text[1:] |= row[1:] != row[:-1]
    at = np.flatnonzero(new)
    docs = np.add.reduceat(per_text, at, dtype=np.int32) if len(at) else np.zeros(0, np.int32)
    h, cuts = h[at], _pieces(h[at], shards)
    some = [s for s in range(shards) if cuts[s] < cuts[s + 1]]
    block = table["_block"][0].as_py()
    return pa.table({
        "shard": pa.array(some, pa.int32()), "_block": pa.array([block] * len(some), pa.int32()),
        "hashes": pa.array([_packed(h[cuts[s]:cuts[s + 1]]) for s in some], pa.binary()),
        "docs": pa.array([docs[cuts[s]:cuts[s + 1]].tobytes() for s in some], pa.binary())})


def _shared(table: pa.Table) -> pa.Table:
    """For each block, those of its anchors that two or more documents hold."""
    parts = [_unpacked(b) for b in table["hashes"].to_pylist()]
    docs = np.concatenate([np.frombuffer(b, np.int32) for b in table["docs"].to_pylist()])
    every, place = np.unique(np.concatenate(parts), return_inverse=True)
    total = np.bincount(place, docs, len(every))
    blocks, shared, common, at = [], [], [], 0
    for block, part in zip(table["_block"].to_pylist(), parts):
        held = total[place[at:at + len(part)]]
        at += len(part)
        if (held > 1).any():
            blocks.append(block)
            shared.append(_packed(part[held > 1]))
            common.append((held[held > 1] >= COMMON_ANCHOR_DOCS).tobytes())
    return pa.table({"_block": pa.array(blocks, pa.int32()), "hashes": pa.array(shared, pa.binary()),
                     "common": pa.array(common, pa.binary())})


def _units(table: pa.Table, known: pa.Table, shards: int, size: int) -> pa.Table:
    """Units of the block's shared anchors by shard: each distinct text once, and where it occurs."""
    texts, found = [pa.array([], pa.large_binary())], [np.zeros((3, 0), np.int64)]
    if known.num_rows and table.num_rows:
        wanted = np.concatenate([_unpacked(b) for b in known["hashes"].to_pylist()])
        common = np.concatenate([np.frombuffer(b, bool) for b in known["common"].to_pylist()])
        order = np.argsort(wanted)
        wanted, common = wanted[order], common[order]
        named, ids = table["_id"].is_valid().to_numpy(), table["_id"].fill_null(0).to_numpy()
        for data, offsets, row, shift in _slices(_binary(table["_text"]), size):
            h, text, at, windows = anchor_units(data, offsets, size)
            place = np.minimum(np.searchsorted(wanted, h), len(wanted) - 1)
            keep = (wanted[place] == h) & named[row[text]]
            h, text, at, windows, split = h[keep], text[keep], at[keep], windows[keep], common[place[keep]]
            if split.any():
                times = np.where(split, windows, 1)
                nth = _nth(times)
                h, text, at, split = (np.repeat(x, times) for x in (h, text, at, split))
                windows, at = np.where(split, 1, np.repeat(windows, times)), at + nth
                word = words_at(data)
                own = h.copy()
                for step in (*range(0, size - 7, 8), size - 8):
                    own = _mix(own ^ word[at + step], 0xE7037ED1A0B428DB)
                h = np.where(split, own, h)
            section = (h >> np.uint64(24)) * np.uint64(shards * SECTIONS) >> np.uint64(40)
            raw = data.tobytes()
            texts.append(pa.array([raw[a:z] for a, z in zip(at.tolist(), (at + windows + size - 1).tolist())], pa.large_binary()))
            found.append(np.stack([section.astype(np.int64), ids[row[text]], at - offsets[text] + shift[text]]))
    coded = pa.chunked_array(texts).combine_chunks().dictionary_encode()
    unit, (section, doc, start) = coded.indices.to_numpy(), np.concatenate(found, axis=1)
    own = np.zeros(len(coded.dictionary), np.int64)
    own[unit] = section
    # texts and their occurrences by shard, each in the order of the block
    order, by_shard = np.argsort(own // SECTIONS, kind="stable"), np.argsort(section // SECTIONS, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    own, unit, doc, start = own[order], place[unit[by_shard]], doc[by_shard], start[by_shard]
    data, ends = _joined(coded.dictionary, order)
    some = np.unique(own // SECTIONS)
    cuts = np.append(np.searchsorted(own // SECTIONS, some), len(own)).tolist()
    held = np.append(np.searchsorted(section[by_shard] // SECTIONS, some), len(unit)).tolist()
    parts = [(slice(a, b), slice(c, d)) for a, b, c, d in zip(cuts, cuts[1:], held, held[1:])]
    block = table["_block"][0].as_py() if table.num_rows else 0
    columns = {
        "texts": [zstandard.compress(data[ends[t.start]:ends[t.stop]].tobytes(), 1) for t, _ in parts],
        "sizes": [_squeezed(np.diff(ends[t.start:t.stop + 1])) for t, _ in parts],
        "section": [_squeezed(own[t] % SECTIONS) for t, _ in parts],
        "unit": [_squeezed(unit[o] - t.start) for t, o in parts],
        "doc": [_squeezed(doc[o], rising=True) for _, o in parts],
        "start": [_squeezed(start[o]) for _, o in parts]}
    return pa.table({"shard": pa.array(some, pa.int32()), "_block": pa.array([block] * len(parts), pa.int32()),
                     **{c: pa.array(v, pa.binary()) for c, v in columns.items()}})


def _joined(texts: pa.Array, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of ``texts`` in some order, and where each text starts, with the end of the last."""
    taken = texts.take(pa.array(order))
    if not len(taken):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    return np.frombuffer(taken.buffers()[2], np.uint8), np.frombuffer(taken.buffers()[1], np.int64)[:len(taken) + 1]


def earlier_ranges(data: np.ndarray, lengths: np.ndarray, unit: np.ndarray, doc: np.ndarray, start: np.ndarray,
                   size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where occurrences of distinct unit texts, joined in ``data``, hold windows that an earlier document
    holds too: the occurrence, and the first and last end of each run of such windows."""
    windows = lengths - size + 1
    before = np.cumsum(windows) - windows
    order, new = window_suffixes(data, np.repeat(np.cumsum(lengths) - lengths, windows) + _nth(windows), size)
    earliest = np.full(len(lengths), np.iinfo(np.int64).max)
    np.minimum.at(earliest, unit, doc)
    first = np.empty(len(order), np.int64)
    first[order] = np.minimum.reduceat(np.repeat(earliest, windows)[order], np.flatnonzero(new))[np.cumsum(new) - 1]

    times = windows[unit]
    offset = _nth(times)
    gone = first[np.repeat(before[unit], times) + offset] < np.repeat(doc, times)
    begin, end = gone.copy(), gone.copy()
    begin[1:] &= ~gone[:-1] | (offset[1:] == 0)
    end[:-1] &= ~gone[1:] | (offset[1:] == 0)
    a, z = np.flatnonzero(begin), np.flatnonzero(end)
    which = np.searchsorted(np.cumsum(times), a, side="right")
    return which, start[which] + offset[a], start[which] + offset[z] + size


def _removed(table: pa.Table, size: int) -> pa.Table:
    """Ranges of documents whose windows an earlier document also holds, by block.

    A shard is worked off in sections, so its suffix arrays stay small however much text
    is repeated."""
    rows = table.to_pylist()
    sizes, section, unit, start = ([_numbers(r[c]) for r in rows] for c in ("sizes", "section", "unit", "start"))
    before = np.cumsum([0, *map(len, sizes)])
    unit = np.concatenate([u + n for u, n in zip(unit, before)])
    block = np.repeat([r["_block"] for r in rows], list(map(len, start)))
    start, doc = np.concatenate(start), np.concatenate([_numbers(r["doc"], rising=True) for r in rows])
    ends = np.cumsum(np.concatenate([[0], *sizes]))
    raw = b"".join(zstandard.decompress(r["texts"]) for r in rows)
    # the same text from several blocks counts once
    coded = pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(raw)]).dictionary_encode()
    same = coded.indices.to_numpy()
    own = np.zeros(len(coded.dictionary), np.int64)
    own[same] = np.concatenate(section)
    unit = same[unit]
    place, found = np.empty(len(own), np.int64), []
    for s in range(SECTIONS):
        some, here = np.flatnonzero(own == s), np.flatnonzero(own[unit] == s)
        if len(some):
            place[some] = np.arange(len(some))
            data, at = _joined(coded.dictionary, some)
            which, lo, hi = earlier_ranges(data, np.diff(at), place[unit[here]], doc[here], start[here], size)
            found.append((here[which], lo, hi))
    which, lo, hi = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(which, kind="stable")
    which, lo, hi = which[order], lo[order], hi[order]
    # occurrences are in the order of their blocks' rows, and a block may have several
    some, at = np.unique(block[which], return_inverse=True)
    parts = np.split(np.argsort(at, kind="stable"), np.cumsum(np.bincount(at, minlength=len(some)))[:-1]) if len(some) else []
    return pa.table({"_block": pa.array(some, pa.int32()),
                     "doc": pa.array([_squeezed(doc[which[p]], rising=True) for p in parts], pa.binary()),
                     "start": pa.array([_squeezed(lo[p]) for p in parts], pa.binary()),
                     "length": pa.array([_squeezed((hi - lo)[p]) for p in parts], pa.binary())})


def _joined_ranges(ranges: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges by document and place; those that touch or overlap become one."""
    doc, start, length = (np.concatenate([np.zeros(0, np.int64), *(_numbers(x, c == "doc") for x in ranges[c].to_pylist())])
                          for c in ("doc", "start", "length"))
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], (start + length)[order]
    other = np.ones(len(doc), bool)
    other[1:] = doc[1:] != doc[:-1]
    # documents are laid end to end, so that one running maximum serves all of them
    shift = (np.cumsum(other) - 1) * (end.max(initial=0) + 1)
    reach = np.maximum.accumulate(end + shift)
    first = np.ones(len(doc), bool)
    first[1:] = other[1:] | ((start + shift)[1:] > reach[:-1])
    at = np.flatnonzero(first)
    last = np.append(at[1:], len(doc))[:len(at)] - 1
    return doc[at], start[at], (reach - shift)[last]


def _merged(table: pa.Table, ranges: pa.Table, whole_chars: bool) -> pa.Table:
    """The block's rows with what is left of each text."""
    doc, start, end = _joined_ranges(ranges)
    kept, removed, spans = [], [], []
    for i, raw in zip(table["_id"].to_pylist(), _binary(table["_text"])):
        data = raw.as_py()
        left, at, n = [], 0, 0
        if i is not None:
            a, z = np.searchsorted(doc, i), np.searchsorted(doc, i, side="right")
            for s, e in zip(start[a:z].tolist(), end[a:z].tolist()):
                left.append(data[at:s])
                at = e
            n = int(z - a)
        left.append(data[at:])
        if whole_chars and n:
            left = [part.decode("utf-8", "ignore").encode() for part in left]
        kept.append(b"".join(left))
        removed.append(len(data) - len(kept[-1]))
        spans.append(n)
    return pa.table({"_id": table["_id"], "_rest": table["_rest"], "kept": pa.array(kept, pa.binary()),
                     "n_bytes": pa.array([k + len(b) for k, b in zip(removed, kept)], pa.int64()),
                     "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64())})


def remove_repeated_strings(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            min_bytes: int = 50, whole_chars: bool = False) -> DataFrame:
    """``df`` without ``text_col``, plus ``kept`` (the remaining bytes), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (maximal removed runs).

    ``id_col`` holds whole numbers; rows whose id is null lose nothing.
    ``min_bytes`` must be at least 24.  With ``whole_chars``, the bytes of UTF-8 characters
    that a removed run cuts in half go too.
    """
    if min_bytes < GRAM + 8:
        raise ValueError(f"min_bytes must be at least {GRAM + 8}")
    docs, blocks = document_blocks(carried(df, id_col, text_col))
    shards = blocks
    by_block = docs.groupBy("_block")
    anchors = by_block.applyInArrow(lambda t: _anchors(t, shards, min_bytes),
                                    "shard int, _block int, hashes binary, docs binary")
    known = anchors.groupBy("shard").applyInArrow(_shared, "_block int, hashes binary, common binary")
    units = by_block.cogroup(known.groupBy("_block")).applyInArrow(
        lambda t, k: _units(t, k, shards, min_bytes),
        "shard int, _block int, texts binary, sizes binary, section binary, unit binary, doc binary, start binary")
    ranges = units.groupBy("shard").applyInArrow(
        lambda t: _removed(t, min_bytes), "_block int, doc binary, start binary, length binary")
    result = StructType([docs.schema["_id"], docs.schema["_rest"], StructField("kept", BinaryType()),
                         *(StructField(c, LongType()) for c in ("n_bytes", "n_removed", "n_spans"))])
    out = by_block.cogroup(ranges.groupBy("_block")).applyInArrow(lambda t, r: _merged(t, r, whole_chars), result)
    return restored(out, id_col)
