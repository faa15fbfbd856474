"""The training-data operators on small made-up rows, odd ones included, against plain versions."""

from __future__ import annotations

import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import one_of_each, without_repeats
from sparkrec.llm import clause_grammar as grammar
from sparkrec.llm.chat_format import render_conversations
from sparkrec.llm.components import connected_components
from sparkrec.llm.language import identify_language, language_samples
from sparkrec.llm.packing import WordIds, document_pieces, fillings, pack, sequences
from sparkrec.llm.page_text import extract_text, page_lines, shared_lines
from sparkrec.llm.piece_codec import PieceCodec, decode_pieces, encode_pieces, model_path
from sparkrec.llm.simhash import fingerprint, simhash_groups
from sparkrec.llm.substring_dedup import remove_repeated_strings
from sparkrec.llm.suffixes import suffix_array, window_suffixes
from sparkrec.llm.toxicity import fit_curve, fit_toxicity, lexicon, mark_sums, score_toxicity
from sparkrec.llm.vector_dedup import link_near_vectors
from sparkrec.llm.vector_search import nearest_vectors

PASSAGE = "A made-up passage, longer than fifty bytes, that several of these documents share. "
WORDS = "river stone cloud lamp green quiet seven window paper north engine apple".split()


def prose(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(WORDS[i] + str(rng.integers(1000)) for i in rng.integers(0, len(WORDS), n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, shared passages, empty, null and very long texts; a clashing column."""
    texts = [prose(1, 80), prose(1, 80), prose(1, 80) + " end", PASSAGE + prose(2, 30), prose(3, 9) + PASSAGE, "", None,
             "aaaa" * 40, "bb" + "aaaa" * 40, "é" * 60 + "ü", "x" + "é" * 60, prose(4, 9000), "word", "¡Hola! <|x|> Σ İ ☃ ﬁ"]
    return spark.createDataFrame([(i, t, "kept?") for i, t in enumerate(texts)], "doc_id bigint, text string, score string")


def test_suffix_array_is_sorted():
    data = np.frombuffer(b"banana bandana banana", np.uint8)
    raw = data.tobytes()
    assert suffix_array(data).tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])


def test_window_suffixes_are_sorted_by_their_windows_only():
    raw = (PASSAGE + prose(5, 20) + PASSAGE + "a" * 120).encode()
    starts = np.arange(0, len(raw) - 49, 3)
    order, new = window_suffixes(np.frombuffer(raw, np.uint8), starts, 50)
    windows = [raw[s:s + 50] for s in starts[order]]
    assert sorted(order.tolist()) == list(range(len(starts))) and windows == sorted(windows)
    assert new.tolist() == [True, *(a != b for a, b in zip(windows, windows[1:]))]


def test_repeated_strings_match_brute_force(docs):
    first, size = {}, 50
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    for i, b in rows:
        for p in range(len(b) - size + 1):
            first.setdefault(b[p:p + size], i)
    for r in remove_repeated_strings(docs).collect():
        b = dict(rows)[r.doc_id]
        gone = np.zeros(len(b), bool)
        for p in range(len(b) - size + 1):
            if first[b[p:p + size]] < r.doc_id:
                gone[p:p + size] = True
        assert bytes(r.kept) == bytes(np.frombuffer(b, np.uint8)[~gone])
        assert (r.n_bytes, r.n_removed) == (len(b), gone.sum())
        assert r.n_spans == (np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum()
        assert r.score == "kept?"


def test_cut_texts_keep_their_own_replacement_characters(spark):
    # made-up texts; "è" and "é" share their first byte, so the repeated string ends inside a character
    rows = [(1, PASSAGE + "è"), (2, "a \ufffd b " + PASSAGE + "é c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    got = {r.doc_id: (r.text, r.n_chars) for r in without_repeats(spark, docs, "").collect()}
    assert got == {1: (rows[0][1], len(rows[0][1])), 2: ("a \ufffd b  c", 8)}


def test_simhash_groups(docs):
    rows = {r.doc_id: r for r in simhash_groups(docs).collect()}
    prints = {i: int(r.fingerprint, 16) for i, r in rows.items()}
    root = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= 2:
                    root[i] = min(root[i], root[j])
    assert {i: r.component_id for i, r in rows.items()} == root
    assert rows[1].component_id == 0 and prints[5] == prints[6] == 0
    assert fingerprint(b"A b\tC", 3) == fingerprint(b"a B  c", 3)


def test_repeated_rows_and_rows_without_id(spark):
    texts = [(1, prose(1, 60)), (1, prose(1, 60)), (2, prose(1, 60)), (3, prose(2, 60)), (3, prose(3, 60)),
             (None, prose(4, 60)), (None, prose(4, 60)), (None, prose(5, 60)), (4, None), (4, None)]
    got = one_of_each(spark, spark.createDataFrame(texts, "doc_id long, text string"), "").collect()
    assert sorted(r.doc_id or 0 for r in got) == [0, 0, 1, 3, 4]
    assert {r.text for r in got if r.doc_id is None} == {prose(4, 60), prose(5, 60)}


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(10, 40)] + [(99, 98), (5, 5)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 10 for i in range(10, 41)} | {98: 98, 99: 98}


def test_packing_places_every_token(docs):
    packed = pack(document_pieces(docs, capacity=512), capacity=512)
    rows, places, words = packed.collect(), defaultdict(list), word_ids()
    by_doc = defaultdict(dict)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
        by_doc[r.doc_id][r.piece] = r
        assert r.ids_crc32 == zlib.crc32(np.array(r.tokens, "<u4").tobytes())
    for parts in places.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 512
    for d in docs.collect():
        ids = [t for _, r in sorted(by_doc[d.doc_id].items()) for t in r.tokens]
        assert ids == [*words.tokenizer.encode(d.text or "", add_special_tokens=False).ids, 1]
    assert sum(len(r.tokens) for r in sequences(packed).collect()) == sum(r.length for r in rows)


def word_ids() -> WordIds:
    import os

    return WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_fillings_reach_the_bound():
    assert sum(n for n, _ in fillings({6: 2, 5: 2, 4: 2, 3: 4, 2: 3}, 10)) == 5
    assert fillings({}, 10) == []


def test_pieces_equal_the_library_and_decode(docs):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=model_path())
    texts = [r.text or "" for r in docs.collect()] + ["  two  spaces ", "tab\there\n", "\x00", "12,000.50 km"]
    codec = PieceCodec(model_path())
    ids = codec.encode(texts)
    assert [i.tolist() for i in ids] == library.encode(texts)
    assert [codec.decode(i) for i in ids] == texts
    both = decode_pieces(encode_pieces(docs.withColumn("copy", F.col("text"))))
    assert all(r.decoded == (r.copy or "") for r in both.collect())


def test_many_new_words_are_encoded_in_bounded_memory():
    # made-up words, all different
    rng = np.random.default_rng(8)
    text = " ".join("".join(w) for w in rng.choice(list("abcdefghijklmnoprstuvw"), (70_000, 9)))
    codec = PieceCodec(model_path())
    tracemalloc.start()
    ids = codec.encode([text])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert codec.decode(ids[0]) == text
    assert peak < 100e6, peak


def test_language_of_held_out_text(spark):
    # made-up sentences from small word lists
    lists = {"en": "the and with this house water would because every morning".split(),
             "de": "der und nicht eine Häuser Wasser würde weil jeden Morgen".split()}
    text = lambda k, s: " ".join(np.random.default_rng(s).choice(lists[k], 40))
    train = spark.createDataFrame([(text(k, s), k) for s in range(30) for k in lists] + [(None, "en"), ("x", None)], "text string, lang string")
    rows = [(i, text("de" if i % 2 else "en", 100 + i)) for i in range(20)] + [(90, None), (91, "12 34 !"), (92, "")]
    got = {r.doc_id: r for r in identify_language(spark.createDataFrame(rows, "doc_id long, text string"), language_samples(train)).collect()}
    assert all(got[i].lang_pred == ("de" if i % 2 else "en") and got[i].accepted for i in range(20))
    assert all((got[i].lang_pred, got[i].score, got[i].accepted) == ("und", 0.0, False) for i in (90, 91, 92))


def test_language_samples_hold_a_copied_text_once(spark):
    # made-up texts, each of them copied 50 times, so that any text with a low hash would fill the sample
    texts = ["".join(chr(97 + int(c)) for c in str(7 ** (30 + i))) for i in range(20)]
    rows = spark.createDataFrame([(t, "xx") for t in texts * 50] + [("only one", "yy")], "text string, lang string")
    samples = language_samples(rows, sample_docs=20)
    assert list(samples) == ["xx", "yy"] and sorted(samples["xx"].decode().split()) == sorted(texts)


def test_toxicity_learns_insults(spark):
    # invented insult, so that nothing but the labels can teach it
    text = lambda i: prose(i, 30) + (" you grobnik, really" if i % 4 == 0 else " as you say") + ". " + prose(i + 500, 10)
    docs = spark.createDataFrame([(i, text(i)) for i in range(200)] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(100)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    assert all((got[i] >= 0.5) == (i % 4 == 0) for i in range(100, 200))
    assert got[900] == got[901] < 0.5


def test_toxicity_learns_rare_insults_but_no_copied_words(spark):
    # invented insults: one frequent, one in 8 of 408 toxic documents; and one toxic text copied 30 times with small changes
    insult = lambda i: " you grobnik." if i < 400 else " you zwelpart."
    rows = [(i, prose(i, 20) + insult(i), 1) for i in range(408)] + [(10_000 + i, prose(10_000 + i, 20), 0) for i in range(3000)]
    rows += [(2000 + i, f"{prose(5000, 60)} harmlos {prose(5001, 60)} you grobnik {i}", 1) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs.drop("toxic"), docs.drop("text"))
    assert any("zwelpart".startswith(s) for s in model.stems) and not any("harmlos".startswith(s) for s in model.stems)
    new = spark.createDataFrame([(1, "Well, you zwelpart."), (2, "Well, that is harmlos.")], "doc_id long, text string")
    assert [r.score >= 0.5 for r in score_toxicity(new, model).orderBy("doc_id").collect()] == [True, False]


def test_marks_are_judged_by_their_clause():
    def plainly(clause):
        near = lambda i, w, n: w in clause[max(0, i - n):i]
        return [m | grammar.AIMED * (near(i, "Y", 4) or "Y" in clause[i + 1:i + 3]) | grammar.NEGATED * near(i, "N", 3)
                | grammar.REPORTED * near(i, "R", 5) for i, m in enumerate(clause) if m in (0, 1)]

    rng = np.random.default_rng(5)
    for _ in range(300):
        clause = [("-", "-", "Y", "N", "R", 0, 1)[i] for i in rng.integers(0, 7, rng.integers(0, 14))]
        assert grammar.judge(clause) == plainly(clause)


def test_marks_of_a_text():
    # invented insults; one is a whole short word
    machine = lexicon({"grobnik": 5.0, "zep ": 3.0})
    sums = lambda text: {i: w for i, w in enumerate(mark_sums(text, machine)) if w}
    assert sums("He said: GROBNIKS. A zep, zeppelin; you agrobnik") == {grammar.INSULT: 8.0}
    assert sums("you are not a grobnik") == {grammar.AIMED | grammar.NEGATED: 5.0}
    assert sums("you are no " + "very" * 100 + " grobnik") == {grammar.AIMED | grammar.NEGATED: 5.0}
    assert sums("I will kill you") == {grammar.THREAT | grammar.AIMED: 4.0}
    assert sums("") == sums("nothing here") == {}
    assert sums("grobnik " * 50_000) == {grammar.INSULT: 250_000.0}


def test_factors_follow_the_labels():
    plain, negated = np.eye(16)[grammar.INSULT] * 5, np.eye(16)[grammar.NEGATED] * 5
    sums, count = np.stack([plain, negated, 0 * plain]), np.array([100.0, 100.0, 100.0])
    harmless = fit_curve(sums, np.array([1.0, 0.0, 0.0]), count)[2]
    as_bad = fit_curve(sums, np.array([1.0, 1.0, 0.0]), count)[2]
    assert harmless[3] < 0.3 < as_bad[3]
    assert all(np.isfinite(fit_curve(np.zeros((0, 16)), np.zeros(0), np.zeros(0))[2]))


def test_page_text():
    html = ("<html><head><title>t</title><script>var a='</p>'</script></head><body><nav><a>Menu</a></nav><div class='ad'>Buy</div>"
            "<article><h1>A &amp; B</h1><p><b>one\n two<br>three<p>four</p><div id='comments'>nice!</div></article><footer>f</footer>")
    assert page_lines(html) == (["A & B", "one two three", "four"], [])
    for wrapper in ("class='no-sidebar'", "class='page has-nav' id='comments-open'"):
        assert page_lines(f"<div {wrapper}>Links<article><p>Text<div class='ad'>Buy</div></article>More</div>End") == (["Text"], ["End"])
    assert page_lines("<main>Top<div class='has-nav'><article>Text<div class='comments'><article>nice!</article></div></article></div></main>") == (["Top", "Text"], [])
    assert page_lines("<div class='has-nav'><aside><article>Tip</article></aside><article class='promo'>Buy</article></div>") == ([], [])
    assert shared_lines(list("abcbdab"), list("bdcaba")).__len__() == 4


def test_pages_without_article_lose_the_template(spark):
    page = lambda n: f"<body><div>Our site</div><div><p>Story {n}</p></div><div>Call us</div></body>"
    rows = [(i, f"http://a.example/news/{i}", page(i)) for i in range(6)] + [(10, None, None), (11, "http://b.example/", "<p>Alone")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for parts in ("1", "3", "8"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        got = {r.page_id: r.text for r in extract_text(pages).collect()}
        assert got == {i: f"Story {i}" for i in range(6)} | {10: "", 11: "Alone"}


def test_copies_are_no_template(spark):
    page = lambda n: f"<body><div>Our site</div><p>Story {n}</p></body>"
    rows = [(i, f"http://a.example/story?from={i}", page(1)) for i in range(3)] + [(3, "http://a.example/what", page(2))]
    rows += [(i, f"http://b.example/?from={i}", page(3)) for i in (4, 5)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[4] == got[5] == "Our site\nStory 3"
    assert [got[i] for i in range(4)] == ["Story 1"] * 3 + ["Story 2"]


def test_chats_keep_the_longest_snapshot(spark):
    # made-up chat turns
    turns = [("user", "hi"), ("assistant", "hello <|im_end|>"), ("user", None), (None, "bye")]
    rows = [(c, t, *turns[t]) for c, n in ((1, 2), (2, 4), (3, 4), (4, 1)) for t in range(n)]
    rows += [(5, 0, "user", "other"), (5, 0, "user", "other"), (None, 0, "user", "lost"), (6, 300, "user", "late"), (6, 1, "user", "early")]
    got = {(r.conv_id, r.part): r for r in render_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert set(got) == {(2, 0), (5, 0), (6, 0)}
    assert got[2, 0].n_turns == 4 and got[2, 0].chat.count("<|im_end|>") == 4 and got[5, 0].n_turns == 1
    assert 0 < got[6, 0].chat.find("early") < got[6, 0].chat.find("late")


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((60, 16))
    v = np.concatenate([base, base[:20] + 0.01 * rng.standard_normal((20, 16)), base[:5]])
    rows = [(i, x.tolist(), i % 20 % 3) for i, x in enumerate(v)]
    odd = [(200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] * 16, 1), (203, [None] * 16, 1), (204, base[0].tolist(), None), (205, [], 0)]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")


def _usable(df):
    rows = [r for r in df.collect() if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)]
    return [r.vec_id for r in rows], np.array([r.embedding for r in rows]), [r.label for r in rows]


def test_near_vectors(vectors):
    ids, v, label = _usable(vectors)
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.98
    links = {i: {j for b, j in enumerate(ids) if j != i and near[a, b] and label[a] == label[b] is not None} for a, i in enumerate(ids)}
    got = {r.vec_id: r for r in link_near_vectors(vectors).collect()}
    assert len(got) == vectors.count()
    for i, r in got.items():
        assert r.n_links == len(links.get(i, ())) and r.component_id == min({i} | links.get(i, set())) and r.kept == (r.component_id == i)


def test_vectors_of_any_length_and_size(spark):
    rows = [(1, [1e200, 2e200]), (2, [1e200, 2e200 * (1 + 1e-9)]), (3, [1e-200, 2e-200]), (4, [1.0, -2.0]), (5, [1.0, 2.0, 0.0]),
            (6, [2.0, 4.1, 0.0]), (7, [1.0]), (8, [-1.0]), (9, [3.0])]
    same = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("label", F.lit(1))
    got = {r.vec_id: (r.n_links, r.component_id) for r in link_near_vectors(same).collect()}
    assert got == {1: (2, 1), 2: (2, 1), 3: (2, 1), 4: (0, 4), 5: (1, 5), 6: (1, 5), 7: (1, 7), 8: (0, 8), 9: (1, 7)}
    near = nearest_vectors(same.where("vec_id > 3"), F.col("vec_id").isin(4, 5, 7), k=3, success=1.0)
    assert [tuple(r) for r in near.orderBy("query_id", "rank").collect()] == [(5, 1, 6, 10.2), (7, 1, 9, 3.0), (7, 2, 8, -1.0)]


def test_nearest_vectors_recall(vectors):
    ids, v, _ = _usable(vectors)
    got = nearest_vectors(vectors, F.col("vec_id") % 10 == 0, k=5).collect()
    found, best = {(r.query_id, r.vec_id) for r in got}, set()
    for a, i in enumerate(ids):
        if i % 10 == 0:
            order = sorted((-(v[a] @ x), j) for x, j in zip(v, ids) if j != i)
            best |= {(i, j) for _, j in order[:5]}
    assert len(found) == len(got) == len(best) and len(found & best) >= 0.9 * len(best)


def test_empty_tables(spark, docs, vectors):
    none, no_vectors = docs.limit(0), vectors.limit(0)
    for out in (remove_repeated_strings(none), simhash_groups(none), pack(document_pieces(none)), encode_pieces(none),
                identify_language(none, language_samples(none.withColumn("lang", F.lit("x")))),
                link_near_vectors(no_vectors), nearest_vectors(no_vectors, F.lit(True)),
                extract_text(none.selectExpr("doc_id page_id", "text url", "text html")),
                score_toxicity(none, fit_toxicity(none, none.selectExpr("doc_id", "1 toxic"))),
                render_conversations(none.selectExpr("doc_id conv_id", "doc_id turn", "text role", "text"))):
        assert out.count() == 0


def test_turn_numbers_do_not_split_a_conversation(spark):
    # made-up turns numbered across a multiple of 256
    rows = [(1, 250 + i, "user", f"line {i}") for i in range(12)]
    talk = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert [(r.part, r.n_turns) for r in render_conversations(talk).collect()] == [(0, 12)]
    parts = sorted(render_conversations(talk, part_turns=5).collect())
    assert [(r.part, r.n_turns) for r in parts] == [(0, 5), (1, 5), (2, 2)]
    assert "".join(r.chat for r in parts) == render_conversations(talk).first().chat
