"""Toxicity scoring with a weighted finite-state pattern grammar.

Words do not score by themselves; matched clauses do.  A first machine reads a text
and marks threats and insults: word stems that stand out in documents labelled toxic, each with a
lower confidence bound of its log-odds as weight, so that a clear insult counts even where
it is rare, as in a less frequent language.  Every clause with a mark is rewritten as a
string of word classes, and composed transducers (see ``clause_grammar``) tell which marks
are aimed at a person, negated or reported.

Each of these conditions multiplies a mark's weight.  The factors and the logistic curve
that turns a document's sum into a probability are fitted together to labelled documents;
where the labels say little, factors stay near ``FACTORS``.

Labels are learned from a bounded sample: ``sample_docs`` documents per label, chosen
by hash; only hashes low enough for about twice that many are ranked.  Whole texts are read in training and in scoring.
Near copies of a text count as one document for its stems, since they are no further evidence.

Results: a null or empty text has no clauses and scores like any clean text; without
labelled toxic documents only threats count; an empty table gives an empty table.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from sparkrec.functions.ranking import top_k
from sparkrec.llm.clause_grammar import AIMED, INSULT, MARKS, NEGATED, REPORTED, THREAT, judge
from sparkrec.llm.frames import carried, restored

MIN_STEM, MAX_STEM = 4, 12
MIN_LOG_ODDS = 3.0
#: Standard errors between a stem's log-odds and their lower bound, which must be above 0: 99% confidence.
ERRORS = 2.58

#: Function words of the grammar, in English, German, French and Spanish.
TARGETS = "you your you're he she him her they them people du dich ihr euch sie tu te toi vous il elle ils tú usted ustedes él ella ellos".split()
NEGATIONS = "not no never neither isn't aren't don't nicht kein keine nie pas jamais nunca ni".split()
REPORTS = "said says say called calls quoted wrote claimed sagte nannte schrieb dit appelé écrit dijo llamó escribió".split()
THREATS = "kill murder hurt destroy strangle shoot töten umbringen tuer frapper matar golpear".split()
CLASSES = {w: c for c, words in zip("YNR", (TARGETS, NEGATIONS, REPORTS)) for w in words}
THREAT_WEIGHT = 4.0

#: Expected factors: an insult aimed at a person, a threat, a threat aimed at a person, a negated and a reported mark.
FACTORS = (1.5, 0.05, 1.5, 0.3, 0.5)
#: Which of the factors apply to each kind of mark.
APPLIES = np.array([[m & 3 == AIMED, m & 3 == THREAT, m & 3 == THREAT | AIMED, m & NEGATED > 0, m & REPORTED > 0] for m in MARKS], float)

_WORD = re.compile(r"[^\W\d_][\w']*")
_CLAUSE_END = re.compile(r"[.!?;:\n]")


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of insult stems, the conditions' factors, and the logistic curve over a document's clause sum.
    A stem that ends in a space is a whole word."""

    stems: dict[str, float]
    slope: float
    offset: float
    factors: tuple[float, ...] = FACTORS

    def clauses(self, sums: np.ndarray) -> np.ndarray:
        """Clause sums of documents, from their ``mark_sums``."""
        return sums @ np.exp(APPLIES @ np.log(self.factors))

    def probability(self, clauses: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.slope * np.log1p(clauses) - self.offset))


def lexicon(stems: dict[str, float]) -> ahocorasick.Automaton:
    """The machine that finds insults and threats in one pass over a text."""
    machine = ahocorasick.Automaton()
    for word in THREATS:
        machine.add_word(word, (len(word), True, THREAT, THREAT_WEIGHT))
    for stem, weight in stems.items():
        word = stem.rstrip()
        machine.add_word(word, (len(word), word != stem, INSULT, weight))
    machine.make_automaton()
    return machine


def mark_sums(text: str, machine: ahocorasick.Automaton) -> np.ndarray:
    """Summed weights of a text's insults and threats, for each kind of mark that the grammar tells apart."""
    text, found, sums = text.lower(), {}, np.zeros(len(MARKS))
    for end, (length, whole, kind, weight) in machine.iter(text):
        start = end + 1 - length
        if not (start and text[start - 1].isalnum() or whole and text[end + 1:end + 2].isalnum()):
            found[start] = kind, weight
    if not found:
        return sums
    ends = [0, *(m.end() for m in _CLAUSE_END.finditer(text)), len(text)]
    clauses: dict[int, list[int]] = {}
    for start in sorted(found):
        clauses.setdefault(bisect_right(ends, start), []).append(start)
    for at, starts in clauses.items():
        symbols, weights, waiting = [], [], starts[::-1]
        for word in _WORD.finditer(text, ends[at - 1], ends[at]):
            marks = []
            while waiting and waiting[-1] < word.end():
                marks.append(found[waiting.pop()])
            symbols += [kind for kind, _ in marks] or [CLASSES.get(word[0], "-")]
            weights += [weight for _, weight in marks]
        for mark, weight in zip(judge(symbols), weights):
            sums[mark] += weight
    return sums


def _sums(texts: pa.Array, machine: ahocorasick.Automaton) -> np.ndarray:
    return np.array([mark_sums(t.as_py() or "", machine) for t in texts]).reshape(-1, len(MARKS))


def family(text: str) -> int:
    """The smallest hash of three words in a row: near copies of a text mostly share it, other texts hardly ever."""
    words = text.lower().split()
    return min(crc32(" ".join(words[i:i + 3]).encode()) for i in range(max(1, len(words) - 2)))


def _with_family(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        yield pa.RecordBatch.from_arrays(
            [b["text"], b["label"], pa.array([family(t.as_py() or "") for t in b["text"]], pa.int64())], ["text", "label", "family"])


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents by label for every word beginning of ``MIN_STEM`` to ``MAX_STEM`` letters, and for whole shorter words."""
    for b in batches:
        counts = Counter(), Counter()
        for text, label in zip(b["text"], b["label"].to_pylist()):
            words = set(_WORD.findall((text.as_py() or "").lower()))
            counts[label].update({w[:n] for w in words for n in range(MIN_STEM, min(len(w), MAX_STEM) + 1)})
            counts[label].update(w + " " for w in words if len(w) < MIN_STEM)
        terms = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in counts)],
            ["stem", "clean", "toxic"])


def choose_stems(rows: list[tuple[str, int, float]]) -> dict[str, float]:
    """From word beginnings (stem, toxic documents, weight), one per family of words.

    A beginning gives way to a longer one that nearly as many toxic documents hold;
    what then starts with a chosen stem adds nothing.
    """
    docs = {s: n for s, n, _ in rows}
    longer: dict[str, int] = {}
    for s, n in docs.items():
        longer[s[:-1]] = max(longer.get(s[:-1], 0), n)
    chosen: dict[str, float] = {}
    for s, n, weight in sorted(rows, key=lambda r: len(r[0])):
        if longer.get(s, 0) < 0.9 * n and not any(s[:k] in chosen for k in range(MIN_STEM, len(s))):
            chosen[s] = weight
    return chosen


def fit_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", sample_docs: int = 10_000,
                 id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Learn stems and the curve from labelled documents (label 0 or 1; others are ignored)."""
    known = labels.select(labels[id_col].alias("id"), labels[label_col].cast("int").alias("label")).where("label in (0, 1)")
    total = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    share = F.when(F.col("label") == 1, 2 * sample_docs / total.get(1, 1)).otherwise(2 * sample_docs / total.get(0, 1))
    low = known.where(F.xxhash64("id") / 2.0 ** 64 + 0.5 <= share)
    ids = top_k(low, "label", [F.xxhash64("id"), F.col("id")], sample_docs).drop("rank")
    rows = (docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
                .join(F.broadcast(ids), "id").select("text", "label")
                .mapInArrow(_with_family, "text string, label int, family bigint").persist())
    n = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count_distinct("family").alias("n")).collect()}
    clean, toxic = n.get(0, 0) + 1, n.get(1, 0) + 1
    odds = F.log((F.col("toxic") + 0.5) / toxic) - F.log((F.col("clean") + 0.5) / clean)
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    apart = rows.groupBy("label", "family").agg(F.min("text").alias("text"))
    found = (apart.mapInArrow(_stem_counts, "stem string, clean bigint, toxic bigint").groupBy("stem")
                 .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
                 .withColumn("odds", odds).withColumn("bound", F.col("odds") - ERRORS * error)
                 .where((F.col("odds") >= MIN_LOG_ODDS) & (F.col("bound") > 0)))
    stems = choose_stems([(r["stem"], r["toxic"], r["bound"]) for r in found.collect()])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = lexicon(stems)
        for b in batches:
            yield pa.RecordBatch.from_arrays([pa.array(list(_sums(b["text"], machine)), pa.list_(pa.float64())), b["label"]], ["sums", "label"])

    points = rows.mapInArrow(weigh, "sums array<double>, label int").groupBy("sums", "label").count().toPandas()
    rows.unpersist()
    sums = np.array(points["sums"].tolist(), float).reshape(-1, len(MARKS))
    return ToxicityModel(stems, *fit_curve(sums, points["label"].to_numpy(float), points["count"].to_numpy(float)))


def fit_curve(sums: np.ndarray, label: np.ndarray, count: np.ndarray) -> tuple[float, float, tuple[float, ...]]:
    """Slope and offset of a logistic curve over log(1 + clause sum), and the factors inside that sum,
    by Newton steps with weak priors.  Both labels weigh the same however rare one is."""
    total = [max(count[label == k].sum(), 1.0) for k in (0, 1)]
    weight = count / np.where(label == 1, total[1], total[0])
    prior = np.array([2.0, -2.0, *np.log(FACTORS)])
    trust = np.diag([1e-3, 1e-3, *[1e-2] * len(FACTORS)])
    w = prior.copy()
    for _ in range(100):
        parts = sums * np.exp(APPLIES @ w[2:])
        clauses = parts.sum(1)
        change = w[0] * (parts @ APPLIES) / (1 + clauses)[:, None]
        x = np.column_stack([np.log1p(clauses), np.ones_like(clauses), change])
        p = 1 / (1 + np.exp(-np.clip(x[:, :2] @ w[:2], -30, 30)))
        step = np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + trust, x.T @ (weight * (p - label)) + trust @ (w - prior))
        w = w - step * min(1.0, 0.5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0]), float(w[1]), tuple(np.exp(w[2:]).tolist())


def score_toxicity(df: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``df`` plus ``score`` (0 to 1) and ``clauses``, the sum behind it."""
    rows = carried(df, id_col, text_col, "string")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = lexicon(model.stems)
        for b in batches:
            clauses = model.clauses(_sums(b["_text"], machine))
            yield pa.RecordBatch.from_arrays(
                [b["_id"], b["_rest"], b["_text"], pa.array(model.probability(clauses), pa.float64()), pa.array(clauses, pa.float64())],
                ["_id", "_rest", "_text", "score", "clauses"])

    schema = StructType([rows.schema["_id"], rows.schema["_rest"], rows.schema["_text"], StructField("score", DoubleType()),
                         StructField("clauses", DoubleType())])
    return restored(rows.mapInArrow(score, schema), id_col, text_col)
