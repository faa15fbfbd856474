"""Suffix arrays in numpy."""

from __future__ import annotations

import numpy as np


def words_at(data: np.ndarray) -> np.ndarray:
    """The 8 bytes at every position, as one number each."""
    return np.ndarray((len(data) - 7,), ">u8", data, strides=(1,)).astype(np.uint64)


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Positions of ``data`` in the order of the suffixes that start there.

    Larsson-Sadakane refinement: suffixes start out ranked by 8 bytes; each pass
    doubles the compared length and re-sorts only groups that still hold ties, by the
    rank of the suffix that follows.
    """
    n = len(data)
    word = words_at(np.concatenate([data, np.zeros(8, np.uint8)]))[:n]
    order = np.argsort(word)
    rank = np.empty(n, np.int64)
    head = np.ones(n, bool)
    head[1:] = word[order[1:]] != word[order[:-1]]
    rank[order] = np.maximum.accumulate(np.where(head, np.arange(n), 0))
    length = 8
    while True:
        size = np.diff(np.append(np.flatnonzero(head), n))
        tied = np.flatnonzero(np.repeat(size > 1, size))
        if not len(tied):
            break
        suffix = order[tied]
        group, follow = rank[suffix], suffix + length
        follow = np.where(follow < n, rank[np.minimum(follow, n - 1)] + 1, 0)
        sort = np.argsort(group * (n + 1) + follow)
        suffix, group, follow = suffix[sort], group[sort], follow[sort]
        order[tied] = suffix
        new = np.ones(len(tied), bool)
        new[1:] = (group[1:] != group[:-1]) | (follow[1:] != follow[:-1])
        head[tied] = new
        rank[suffix] = np.maximum.accumulate(np.where(new, tied, 0))
        length *= 2
    return order


def window_suffixes(data: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A suffix array of ``starts`` alone, by the first ``size`` bytes (8 or more) of each suffix: the
    places in ``starts`` in that order, and whether each differs from the one before it.

    Suffixes start out ranked by 8 bytes; each pass re-sorts only those still tied, by their
    group and as many of the next bytes as fit beside its number.
    """
    word = words_at(np.concatenate([data, np.zeros(8, np.uint8)]))
    key = word[starts]
    order = np.argsort(key)
    key = key[order]
    new = np.ones(len(order), bool)
    new[1:] = key[1:] != key[:-1]
    length = 8
    while length < size:
        tied = np.flatnonzero(~new | np.append(~new[1:], False))
        if not len(tied):
            break
        group = np.cumsum(new[tied])
        step = min((64 - int(group[-1]).bit_length()) // 8, size - length)
        suffix = order[tied]
        follow = word[starts[suffix] + length] >> np.uint64(64 - 8 * step)
        key = (group.astype(np.uint64) << np.uint64(8 * step)) | follow
        sort = np.argsort(key)
        order[tied], key = suffix[sort], key[sort]
        new[tied[1:]] |= key[1:] != key[:-1]
        length += step
    return order, new
