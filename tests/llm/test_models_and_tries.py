"""Quality scores, whitened vectors and shared openings on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from sparkrec.llm import prefix_trie, quality
from sparkrec.llm.prefix_trie import ZFastTrie, conversation_trie, two_fattest
from sparkrec.llm.quality import fit_quality, score_quality, text_features
from sparkrec.llm.whitening import whiten_vectors

WORDS = "river stone cloud lamp green quiet seven window paper north engine apple".split()


def prose(seed: int, n: int, junk: bool = False) -> str:
    """Made-up prose, or junk that repeats each word."""
    words = [WORDS[i] + "aeiou"[i % 5] for i in np.random.default_rng(seed).integers(0, len(WORDS), n)]
    return " ".join(w + " " + w if junk else w for w in words)


def test_quality_is_learned_and_holds_for_unseen_documents(spark):
    rows = [(i, prose(i, 30 + i % 50, i % 4 == 0), "mine") for i in range(240)]
    odd = [(900, None, "x"), (901, "", "x"), (902, " \n", "x"), (903, prose(5, 90_000), "x"), (None, prose(7, 40), "x"), (904, "😀", "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(160)] + [(1, None), (2, 7)], "doc_id long, quality int")
    got = {r.doc_id: r.score for r in score_quality(docs, fit_quality(docs, labels)).collect()}
    assert len(got) == 246
    assert np.mean([(got[i] >= 0.5) == (i % 4 > 0) for i in range(160, 240)]) > 0.95
    assert got[900] == got[901] == got[902]
    assert got[903] > 0.5 and got[None] > 0.5


def test_quality_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    model = fit_quality(docs, none)
    assert [r.score for r in score_quality(docs, model).collect()] == [0.5]
    assert score_quality(docs.limit(0), model).collect() == []


def test_pieces_of_a_long_text_have_the_features_of_the_whole(monkeypatch):
    text = prose(3, 400) + " end\n\n" + "x" * 300 + " é☃ " + prose(4, 50, junk=True)
    total = lambda: np.bincount(np.concatenate(list(text_features(text))), minlength=quality.BUCKETS)
    whole = total()
    monkeypatch.setattr(quality, "PIECE", 64)
    assert (total() == whole).all()


@pytest.mark.parametrize("count_copies", [True, False])
def test_whitened_vectors_match_a_plain_version(spark, count_copies):
    rng = np.random.default_rng(1)
    made = rng.normal(size=(60, 6)) @ rng.normal(size=(6, 6)) + 100
    made[40:] = made[3]
    odd = [(100, None, 0), (101, [], 0), (102, [1.0, None] * 3, 0), (103, [float("nan")] * 6, 0), (104, [float("inf")] * 6, 0), (0, made[0].tolist(), 0)]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(made)] + odd
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n int")
    got = sorted(whiten_vectors(df, components=4, count_copies=count_copies).collect(), key=lambda r: r.vec_id)
    x = np.floor(np.concatenate([made[:1], made]) * 64).astype(int) + 1_000_000
    fit = x if count_copies else np.unique(x, axis=0)
    variance, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = (x - fit.mean(0)) @ directions[:, ::-1][:, :4] / np.sqrt(variance[::-1][:4])
    assert [r.vec_id for r in got] == [0, *range(60)]
    assert np.allclose(np.abs([r.whitened for r in got]), np.abs(want), atol=1e-8)
    assert [r.deviation for r in got] == ((len(fit) * x - fit.sum(0)) ** 2).sum(1).tolist()
    assert np.allclose(got[0].explained, variance[::-1][:4] / variance.sum())
    assert {r.n for r in got} == {len(fit)} and got[0].identity_error < 1e-9


def test_whitening_of_degenerate_tables(spark):
    frame = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert whiten_vectors(frame([])).collect() == []
    same = whiten_vectors(frame([(1, [1.0, 2.0]), (2, [1.0, 2.0])])).collect()
    assert [(r.n, r.deviation, r.whitened) for r in same] == [(2, 0, [])] * 2
    mixed = whiten_vectors(frame([(1, [1.0, 2.0]), (2, [3.0, 1e300]), (3, [5.0])])).collect()
    assert sorted((r.vec_id, r.n, r.deviation) for r in mixed if r.vec_id != 2) == [(1, 2, None), (3, 1, 0)]


def plain_openings(talks: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Every opening of every conversation, counted one by one."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(int)
    for conv in sorted(talks):
        turns = tuple(talks[conv])
        ends[turns].append(conv)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
    for node in filter(len, members):
        children[node[:-1]] += 1
    rows = []
    for node, own in members.items():
        below = [m for m in members if m[:len(node)] == node]
        saved = sum((len(members[m]) - 1) * len(re.findall(prefix_trie.WORD, m[-1][1])) for m in below if m)
        rows.append((own[0], len(node), members[node[:-1]][0] if node else None, len(own), children[node],
                     sum(not children[m] for m in below), saved, hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()))
    return sorted(rows)


@pytest.mark.parametrize("limit", [prefix_trie.TRIE_TURNS, 3])
def test_openings_match_a_plain_count(spark, monkeypatch, limit):
    # made-up chats over few distinct turns, so that most openings are shared
    monkeypatch.setattr(prefix_trie, "TRIE_TURNS", limit)
    rng = np.random.default_rng(5)
    talks = {int(c): [("user", f"a{rng.integers(2)} b") for _ in range(rng.integers(0, 9))] for c in rng.permutation(9000)[:120]}
    talks[3] = [("", ""), ("user", "a0 b")]
    talks[9001] = [("user", "a0 b")] * 300
    rows = [(c, t, None if not r else r, x or None, "mine") for c, turns in talks.items() for t, (r, x) in enumerate(turns)]
    df = spark.createDataFrame(rows + [(None, 1, "user", "lost", "")], "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    assert sorted(map(tuple, conversation_trie(df, ids).collect())) == plain_openings(talks)
    assert conversation_trie(df.limit(0)).collect() == []


def test_exit_nodes_are_found_by_binary_search():
    assert [two_fattest(*x) for x in ((0, 1), (0, 5), (4, 7), (5, 7), (8, 12))] == [1, 4, 6, 6, 12]
    trie, key = ZFastTrie(), lambda s: b"".join(hashlib.md5(s[:d].encode()).digest() for d in range(1, len(s) + 1))
    for i, s in enumerate(["abcdefgh", "abcdxy", "abc", "q"]):
        trie.insert(key(s), np.zeros(len(s), np.int32), 1, i)
    end = lambda s: trie.end[trie.locate(key(s))[0]]
    assert [end(s) for s in ("abcdefgh", "abcdefzz", "abcdxyzz", "ab", "abcd", "z", "")] == [8, 4, 6, 0, 4, 0, 0]
