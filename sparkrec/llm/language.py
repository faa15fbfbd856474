"""Language identification by compression.

Each language gets a dictionary of sample text.  A text is compressed with every
dictionary and assigned to the language whose dictionary makes it smallest: text
compresses best beside text of its own language.  Only letters count; they are
lower-cased and the rest becomes single spaces.  Long texts are compressed in chunks
whose sizes add up, so all of a text has a say and its own repeats do not drown the
dictionary's part.

The sample is bounded: ``sample_docs`` labelled documents per language with
``SNIPPET`` characters each, chosen by hash; exact copies of a text count as one there.  A text whose best language leads by less
than ``min_margin`` of its compressed size is not accepted.

Results: a null text or one without letters is ``und``, not accepted, with score 0;
equally small sizes go to the language with more labelled documents; without labelled
rows every text is ``und``; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from sparkrec.functions.ranking import top_k
from sparkrec.llm.frames import carried, restored

SNIPPET = 1000
CHUNK = 4096
LEVEL = 3
#: How sharply the score turns a lead in size into certainty: a lead of 5% gives about 0.92.
SHARPNESS = 50.0

_LETTERS = bytes(c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def letters(text: str | None) -> bytes:
    """Lower-case letters of a text in UTF-8, other ASCII as single spaces."""
    return b" ".join((text or "").lower().encode().translate(_LETTERS).split())


def language_samples(df: DataFrame, text_col: str = "text", lang_col: str = "lang",
                     sample_docs: int = 400) -> dict[str, bytes]:
    """Dictionary text per language, the most frequent language first."""
    known = df.select(df[text_col].alias("text"), df[lang_col].alias("lang")).where("lang is not null and text rlike '\\\\p{L}'")
    key = F.xxhash64("text")
    room = F.greatest(F.lit(1), F.length("text") - SNIPPET)
    part = F.substring(F.col("text"), F.pmod(key, room).cast("int") + 1, F.lit(SNIPPET))
    low = top_k(known.select("lang", key.alias("key")).distinct(), "lang", [F.col("key")], sample_docs)
    chosen = (known.select("lang", key.alias("key"), part.alias("part")).join(F.broadcast(low), ["lang", "key"])
                   .groupBy("lang", "rank").agg(F.min("part").alias("part")))
    texts: dict[str, list[str]] = {}
    for r in chosen.orderBy("lang", "rank").collect():
        texts.setdefault(r["lang"], []).append(r["part"])
    counts = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {k: b" ".join(map(letters, texts[k])) for k in sorted(texts, key=lambda k: (-counts[k], k))}


def identify_language(df: DataFrame, samples: dict[str, bytes], min_margin: float = 0.005, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``df`` plus ``lang_pred``, ``score`` (0 to 1) and ``accepted``."""
    rows = carried(df, id_col, text_col, "string")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = []
        for text in samples.values():
            d = zstandard.ZstdCompressionDict(text, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            d.precompute_compress(level=LEVEL)
            coders.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=d, write_content_size=False, write_dict_id=False))
        names = list(samples)

        def one(text: str | None) -> tuple[str, float, bool]:
            data = letters(text)
            if not names or not any(map(str.isalpha, data.decode())):
                return "und", 0.0, False
            parts = [data[a:a + CHUNK] for a in range(0, len(data), CHUNK)]
            sizes = [sum(len(c.compress(p)) for p in parts) for c in coders]
            best = min(sizes)
            lead = [(s - best) / best for s in sizes]
            second = min(lead[:(at := sizes.index(best))] + lead[at + 1:], default=1.0)
            return names[at], 1 / sum(exp(-SHARPNESS * x) for x in lead), second >= min_margin

        for b in batches:
            found = [one(t.as_py()) for t in b["_text"]]
            pred, score, accepted = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [b["_id"], b["_rest"], b["_text"], pa.array(pred, pa.string()), pa.array(score, pa.float64()), pa.array(accepted, pa.bool_())],
                ["_id", "_rest", "_text", "lang_pred", "score", "accepted"])

    schema = StructType([rows.schema["_id"], rows.schema["_rest"], rows.schema["_text"], StructField("lang_pred", StringType()),
                         StructField("score", DoubleType()), StructField("accepted", BooleanType())])
    return restored(rows.mapInArrow(predict, schema), id_col, text_col)
