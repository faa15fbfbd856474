"""Shared openings of conversations, from z-fast tries.

A conversation is the sequence of its turns (role and text).  Every distinct opening of d
turns is a node of depth d; conversations that start with it are its members.

Turns become 128-bit hashes, and every prefix of a conversation the sum of its turns' hashes,
each mixed with its place.  Each task builds a compacted trie of its conversations.  An edge
of the trie spans many depths; it is stored under the hash of its prefix at one of them, the
"two-fattest" one (the multiple of the largest power of two), so the node where a conversation
leaves the trie is found by binary search over depths.  Equal conversations of a batch are
inserted once.  Edges are expanded into one node per depth at the end, and the nodes of all
tasks are added up by hash, so the result doesn't depend on how conversations were dealt out.

Each node belongs to its smallest member, whose nodes form a chain down to its last turn.
Sums over subtrees follow without walking the tree: every chain adds its total to the
openings above it.

Only hashes, word counts and ids are shuffled, never texts.  A task holds up to ``TRIE_TURNS``
turns, and those of one conversation (28 bytes a turn).

Results: turns are ordered by number, null first, equal numbers by a hash of role and text;
a null role or text counts as empty; repeated rows are turns of their own; rows without a
conversation id are left out; an empty table gives an empty table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkrec.operators.joins import salted_join
from sparkrec.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
#: A task passes its nodes on and starts a new trie beyond so many turns.
TRIE_TURNS = 4_000_000
#: Ids of members that end at one node are joined in lots of 2 ** ID_BITS consecutive ids.
ID_BITS = 12

KEY = pa.struct([("a", pa.int64()), ("b", pa.int64())])
PATHS = "conv_id bigint, path array<struct<a: bigint, b: bigint>>, words array<int>"
NODES = "a bigint, b bigint, up_a bigint, up_b bigint, depth int, words int, n_convs bigint, conv_id bigint, n_ends bigint"


def two_fattest(low: int, high: int) -> int:
    """The number in (low, high] that is a multiple of the largest power of two."""
    return high & -(1 << ((low ^ high).bit_length() - 1))


class ZFastTrie:
    """Compacted trie over prefix keys: 16 bytes for each depth of a sequence.

    Node ``i`` spans depths ``start[i] + 1`` to ``end[i]`` of ``keys[i]``; node 0 is the root."""

    def __init__(self) -> None:
        self.keys, self.words, self.parent, self.start, self.end = [b""], [None], [-1], [0], [0]
        self.count, self.first = [0], [None]
        self.handles: dict[bytes, int] = {}
        self.branches: dict[bytes, int] = {}
        self.turns = 0

    def locate(self, keys: bytes) -> tuple[int, int | None]:
        """The deepest node whose end lies on ``keys``, and the edge below it that ``keys`` enters, if any."""
        at, low, high = 0, 0, len(keys) // 16
        while low < high:
            depth = two_fattest(low, high)
            node = self.handles.get(keys[16 * depth - 16:16 * depth])
            if node is None:
                high = depth - 1
            elif self.end[node] <= len(keys) // 16 and self._matches(node, keys, self.end[node]):
                at, low = node, self.end[node]
            else:
                return self.parent[node], node
        return at, self.branches.get(keys[16 * self.end[at]:16 * self.end[at] + 16])

    def _matches(self, node: int, keys: bytes, depth: int) -> bool:
        return self.keys[node][16 * depth - 16:16 * depth] == keys[16 * depth - 16:16 * depth]

    def _add(self, keys: bytes, words: np.ndarray, parent: int, end: int) -> int:
        node = len(self.keys)
        for column, value in ((self.keys, keys), (self.words, words), (self.parent, parent), (self.start, self.end[parent]),
                              (self.end, end), (self.count, 0), (self.first, None)):
            column.append(value)
        self._index(node)
        return node

    def _index(self, node: int) -> None:
        keys, start = self.keys[node], self.start[node]
        handle = two_fattest(start, self.end[node])
        self.handles[keys[16 * handle - 16:16 * handle]] = node
        self.branches[keys[16 * start:16 * start + 16]] = node

    def insert(self, keys: bytes, words: np.ndarray, count: int, first: int) -> None:
        """Add ``count`` equal sequences, the smallest id among them being ``first``."""
        length = len(keys) // 16
        at, edge = self.locate(keys)
        if self.end[at] < length and edge is not None:
            low, high = self.end[at] + 1, min(length, self.end[edge])
            while low < high:
                middle = (low + high + 1) // 2
                low, high = (middle, high) if self._matches(edge, keys, middle) else (low, middle - 1)
            at = self._split(edge, low)
        if self.end[at] < length:
            at = self._add(keys, words, at, length)
            self.turns += length
        self.count[at] += count
        self.first[at] = first if self.first[at] is None else min(first, self.first[at])

    def _split(self, edge: int, depth: int) -> int:
        """A new node that ends at ``depth`` on the edge, which goes on below it."""
        upper = self._add(self.keys[edge], self.words[edge], self.parent[edge], depth)
        self.parent[edge], self.start[edge] = upper, depth
        self._index(edge)
        return upper

    def nodes(self) -> pa.RecordBatch | None:
        """One row per depth of every edge: keys, members, smallest member and how many end there."""
        members, first, ends = list(self.count), list(self.first), self.count
        for i in sorted(range(1, len(ends)), key=lambda i: -self.end[i]):
            p = self.parent[i]
            members[p] += members[i]
            first[p] = first[i] if first[p] is None else min(first[p], first[i])
        if not members[0]:
            return None
        span = np.array(self.end) - np.array(self.start)
        span[0] = 1
        key, up, words = [np.zeros((1, 2), np.int64)], [np.zeros((1, 2), np.int64)], [np.zeros(1, np.int32)]
        for keys, w, start, end in zip(self.keys[1:], self.words[1:], self.start[1:], self.end[1:]):
            own = np.frombuffer(keys[:16 * end], np.int64).reshape(-1, 2)
            key.append(own[start:])
            up.append(own[start - 1:end - 1] if start else np.concatenate([np.zeros((1, 2), np.int64), own[:-1]]))
            words.append(w[start:end])
        key, up, last = np.concatenate(key), np.concatenate(up), np.cumsum(span) - 1
        ending = np.zeros(len(key), np.int64)
        ending[last] = ends
        depth = np.repeat(np.array(self.end), span) - (np.repeat(last, span) - np.arange(len(key)))
        columns = [key[:, 0], key[:, 1], up[:, 0], up[:, 1], depth.astype(np.int32), np.concatenate(words),
                   np.repeat(np.array(members), span), np.repeat(np.array(first, np.int64), span), ending]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns],
                                          ["a", "b", "up_a", "up_b", "depth", "words", "n_convs", "conv_id", "n_ends"])


def _spread(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _prefix_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of turns to hashes of prefixes."""
    for b in batches:
        turns = b["turns"]
        offsets = turns.offsets.to_numpy() - turns.offsets[0].as_py()
        flat, length = turns.flatten(), np.diff(offsets)
        place = np.arange(len(flat)) - np.repeat(offsets[:-1], length) + 1
        sums = []
        for name in ("a", "b"):
            mixed = _spread(flat.field(name).to_numpy().view(np.uint64) + _spread(place.astype(np.uint64)))
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed, dtype=np.uint64)])
            sums.append(pa.array((total[1:] - np.repeat(total[offsets[:-1]], length)).view(np.int64)))
        at = pa.array(offsets, pa.int32())
        yield pa.RecordBatch.from_arrays(
            [b["conv_id"], pa.ListArray.from_arrays(at, pa.StructArray.from_arrays(sums, fields=list(KEY))),
             pa.ListArray.from_arrays(at, flat.field("words"))], ["conv_id", "path", "words"])


def _trie_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of the tries over all conversations of a task."""
    trie = ZFastTrie()
    for b in batches:
        flat, words = b["path"].flatten(), b["words"].flatten().to_numpy()
        keys = np.column_stack([flat.field(c).to_numpy() for c in ("a", "b")]).tobytes()
        at = b["path"].offsets.to_numpy() - b["path"].offsets[0].as_py()
        equal: dict[bytes, list[int]] = {}
        for row, conv in enumerate(b["conv_id"].to_pylist()):
            end = keys[max(16 * at[row], 16 * at[row + 1] - 16):16 * at[row + 1]]
            seen = equal.setdefault(end, [row, 0, conv])
            seen[1], seen[2] = seen[1] + 1, min(seen[2], conv)
        for row, count, first in equal.values():
            trie.insert(keys[16 * at[row]:16 * at[row + 1]], words[at[row]:at[row + 1]], count, first)
            if trie.turns > TRIE_TURNS:
                yield trie.nodes()
                trie = ZFastTrie()
    if (rest := trie.nodes()) is not None:
        yield rest


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's lots of ids, which arrive in order; only the running digest is held."""
    node, digest, done = None, None, []

    def rows() -> pa.RecordBatch:
        a, b, text = zip(*done) if done else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(text, pa.string())], ["a", "b", "ends"])

    for batch in batches:
        done = []
        for a, b, ids in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), batch["ids"]):
            if (a, b) == node:
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256()
            digest.update(ids.as_py().encode())
        yield rows()
    done = [(*node, digest.hexdigest())] if node else []
    yield rows()


def _member_digests(paths: DataFrame) -> DataFrame:
    """``a``, ``b`` and ``ends``: digest of the ids of conversations that end at a node, ascending and comma-joined."""
    last = F.when(F.size("path") > 0, F.try_element_at("path", F.greatest(F.size("path"), F.lit(1))))
    own = paths.select("conv_id", *[F.coalesce(last[c], F.lit(0)).alias(c) for c in ("a", "b")])
    lots = own.groupBy("a", "b", F.shiftright("conv_id", ID_BITS).alias("lot")).agg(
        F.concat_ws(",", F.sort_array(F.collect_list("conv_id")).cast("array<string>")).alias("ids"))
    return lots.repartition("a", "b").sortWithinPartitions("a", "b", "lot").mapInArrow(_digests, "a bigint, b bigint, ends string")


def conversation_trie(df: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
                      role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per distinct opening: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes in its subtree), ``saved_tokens`` (words that its
    subtree's members repeat) and ``ends_sha256`` (digest of the members without further turns).

    ``conversations`` lists the ids that count as conversations besides those in ``df``; those without turns are
    members of the root alone."""
    role, text = (F.coalesce(df[f"`{c}`"].cast("string"), F.lit("")) for c in (role_col, text_col))
    turn = F.struct(df[f"`{turn_col}`"].alias("turn"), F.xxhash64(role, text).alias("a"), F.xxhash64(text, F.lit("b"), role).alias("b"),
                    F.regexp_count(text, F.lit(WORD)).alias("words"))
    rows = df.select(df[f"`{conv_col}`"].cast("bigint").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(conversations[f"`{conv_col}`"].cast("bigint").alias("conv_id")), allowMissingColumns=True)
    lists = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    paths = cut_lineage(lists.mapInArrow(_prefix_keys, PATHS))

    nodes = (paths.mapInArrow(_trie_nodes, NODES).groupBy("a", "b", "up_a", "up_b", "depth", "words")
                  .agg(F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.sum("n_ends").alias("n_ends")))
    chain = Window.partitionBy("conv_id")
    below = chain.orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nodes = cut_lineage(nodes.select(
        "*", F.min("depth").over(chain).alias("top"), F.max((F.col("n_convs") == F.col("n_ends")).cast("int")).over(chain).alias("leaf"),
        F.sum((F.col("n_convs") - 1) * F.col("words")).over(below).alias("saved")))

    tops = nodes.where("depth = top and depth > 0")
    above = (tops.select("conv_id", "top", "leaf", "saved").join(paths, "conv_id")
                 .select("leaf", "saved", F.explode(F.concat(F.array(F.struct(F.lit(0).cast("bigint").alias("a"), F.lit(0).cast("bigint").alias("b"))),
                                                             F.slice("path", 1, F.col("top") - 1))).alias("key")))
    added = (above.select("key.a", "key.b", "leaf", "saved", F.lit(0).alias("child"))
                  .union(nodes.where("depth > 0").select("up_a", "up_b", F.lit(0), F.lit(0), F.lit(1)))
                  .groupBy("a", "b").agg(F.sum("leaf").alias("more_leaves"), F.sum("saved").alias("more_saved"), F.sum("child").alias("children")))
    owners = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("owner"))
    parents = salted_join(tops.select("up_a", "up_b", "conv_id"), owners, ["up_a", "up_b"], "conv_id", how="left").select("conv_id", "owner")

    or_none = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return (nodes.join(added, ["a", "b"], "left").join(_member_digests(paths), ["a", "b"], "left").join(parents, "conv_id", "left")
                 .select("conv_id", F.col("depth").cast("bigint").alias("depth"),
                         F.when(F.col("depth") > F.col("top"), F.col("conv_id")).otherwise(F.col("owner")).alias("parent_conv_id"),
                         "n_convs", or_none("children").alias("n_children"), (F.col("leaf") + or_none("more_leaves")).alias("n_leaves"),
                         (F.col("saved") + or_none("more_saved")).alias("saved_tokens"),
                         F.coalesce("ends", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
