"""Document quality from learned vectors of words and character n-grams.

Every word, pair of neighbouring words and run of 3 to 5 characters of a word (with the
space on either side) is hashed to one of ``buckets`` vectors.  A document is the average
of its vectors; an output layer with softmax turns it into the probability of label 1.
Vectors and output layer are learned together by stochastic gradient descent.  Pairs are
hashed by the difference of their words, so "the same word again" is one feature, whichever
word it is.  Every document also holds one end mark, the only feature of an empty text.

The model is fitted to a bounded sample: the ``sample_docs`` labelled documents whose ids
have the lowest hash, exact copies once.  Scoring reads whole texts, in pieces that end at white
space, and adds the pieces up.

Results: a null text counts as empty; rows with a null id or equal ids are scored like any
other; without labelled documents every score is 0.5; an empty table gives an empty table;
labels other than 0 and 1 are ignored.  A result column replaces a column of the same name.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from sparkrec.llm.frames import carried, restored

BUCKETS = 1 << 16
#: Lengths of the character runs.
RUNS = (3, 4, 5)
#: Code points per piece of a long text; a piece is extended to the next white space.
PIECE = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)


def _bucket(h: np.ndarray, kind: int, buckets: int) -> np.ndarray:
    """The top bits of 64-bit hashes, mixed with the kind of feature; ``buckets`` is a power of two."""
    return (((h ^ (h >> np.uint64(29))) + np.uint64(kind)) * _BASE >> np.uint64(65 - buckets.bit_length())).astype(np.int64)


def _pieces(text: str) -> Iterator[str]:
    start = 0
    while start < len(text):
        end = min(start + PIECE, len(text))
        while end < len(text) and text[end] > " ":
            end += 1
        yield text[start:end]
        start = end


def text_features(text: str, buckets: int = BUCKETS) -> Iterator[np.ndarray]:
    """Buckets of all features of a text, repeats included, piece by piece."""
    yield np.zeros(1, np.int64)
    last = None
    for piece in _pieces(text):
        c = np.frombuffer(f" {piece} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        c[c <= 32] = 32
        space = c == 32
        c = c[~(space & np.concatenate([[False], space[:-1]]))]
        space = c == 32
        run, inside = c, np.zeros(len(c), bool)
        for n in range(2, min(RUNS[-1], len(c)) + 1):
            run = run[:-1] * _BASE + c[n - 1:]
            inside = inside[:-1] | space[n - 2:-1] if n > 2 else inside[:-1]
            if n in RUNS:
                yield _bucket(run[~inside], n, buckets)
        start = np.flatnonzero(space)[:-1] + 1
        if len(start) and len(c) > 2:
            length = np.diff(np.append(start, len(c)))
            power = np.cumprod(np.full(length.max(), _BASE))
            at = np.arange(len(c) - 1) - np.repeat(start - 1, length)
            words = np.add.reduceat(c[1:] * power[at], start - 1)
            yield _bucket(words, 1, buckets)
            words = words if last is None else np.append(last, words)
            yield _bucket(words[1:] - words[:-1], 2, buckets)
            last = words[-1]


@dataclass
class QualityModel:
    """A vector per bucket and the output layer, one column per label."""
    vectors: np.ndarray
    output: np.ndarray

    def bucket_scores(self) -> np.ndarray:
        """What each bucket adds to the lead of label 1: averaging and output layer are linear,
        so a bucket's vector can meet the output layer once instead of once per document."""
        return (self.vectors @ (self.output[:, 1] - self.output[:, 0])).astype(float)


def train(samples: list[tuple[np.ndarray, np.ndarray, int]], buckets: int = BUCKETS, width: int = 8, epochs: int = 4,
          rate: float = 50.0, seed: int = 7) -> QualityModel:
    """Fit to (buckets, their shares of the document, label) by gradient steps, one document at a time."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / width, 1 / width, (buckets, width)).astype(np.float32)
    output = np.zeros((width, 2))
    steps, done = epochs * len(samples), 0
    for _ in range(epochs):
        for i in rng.permutation(len(samples)):
            ids, share, label = samples[i]
            average = share @ vectors[ids]
            z = average @ output
            p = np.exp(z - z.max())
            p /= p.sum()
            p[label] -= 1
            step = rate * (1 - done / steps)
            change = output @ p
            output -= min(step, 1.0) * np.outer(average, p)
            vectors[ids] -= np.outer(step * share, change)
            done += 1
    return QualityModel(vectors, output)


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", sample_docs: int = 4000,
                id_col: str = "doc_id", text_col: str = "text", buckets: int = BUCKETS) -> QualityModel:
    """Learn from up to ``sample_docs`` labelled documents, whose whole texts count.

    What reaches the driver is at most 8 bytes per bucket and document, however long the texts."""
    known = labels.select(labels[id_col].alias("id"), labels[label_col].cast("int").alias("label")).where("label in (0, 1)")
    chosen = known.distinct().orderBy(F.xxhash64("id"), "id", "label").limit(sample_docs)
    texts = (docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text")).join(F.broadcast(chosen), "id")
                 .select("label", F.coalesce("text", F.lit("")).alias("text")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for text, label in zip(b["text"], b["label"]):
                total = np.zeros(buckets, np.int64)
                for f in text_features(text.as_py(), buckets):
                    total += np.bincount(f, minlength=buckets)
                ids = np.flatnonzero(total)
                share = (total[ids] / total.sum()).astype(np.float32)
                yield pa.RecordBatch.from_pydict({"label": [label.as_py()], "ids": [ids.astype(np.int32)], "share": [share]},
                                                 pa.schema([("label", pa.int32()), ("ids", pa.list_(pa.int32())), ("share", pa.list_(pa.float32()))]))

    found = texts.mapInArrow(count, "label int, ids array<int>, share array<float>").toArrow().combine_chunks()
    samples = {(ids.values.to_numpy().tobytes(), share.values.to_numpy().tobytes(), label.as_py())
               for label, ids, share in zip(found["label"], found["ids"], found["share"])}
    return train([(np.frombuffer(ids, np.int32), np.frombuffer(share, np.float32), label)
                  for ids, share, label in sorted(samples)], buckets)


def score_quality(df: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``df`` plus ``score``, the probability of label 1."""
    rows = carried(df, id_col, text_col, "string")
    worth = df.sparkSession.sparkContext.broadcast(model.bucket_scores())

    def lead(text: str) -> float:
        parts = [(worth.value[f].sum(), len(f)) for f in text_features(text, len(worth.value))]
        return sum(p[0] for p in parts) / sum(p[1] for p in parts)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = np.array([lead(t.as_py() or "") for t in b["_text"]], float)
            yield pa.RecordBatch.from_arrays(
                [b["_id"], b["_rest"], b["_text"], pa.array(1 / (1 + np.exp(-np.clip(found, -700, 700))), pa.float64())],
                ["_id", "_rest", "_text", "score"])

    schema = StructType([rows.schema["_id"], rows.schema["_rest"], rows.schema["_text"], StructField("score", DoubleType())])
    return restored(rows.mapInArrow(score, schema), id_col, text_col)
