"""Hand-worked cases for the jobs that compare models and prepare their rows."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest

from sparkrec.operators import encoding
from sparkrec.plans import  text_jobs


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_rows_by_feature_dictionary(spark):
    df = spark.createDataFrame([(1, 5, "b"), (2, 0, "a"), (3, None, "?")], "id long, n int, s string")
    fields = [("n", "numeric"), ("s", "categorical")]
    rows = encoding.dictionary_rows(df, "id", fields, encoding.feature_dictionary(df, fields)).collect()
    assert {r.id: (r.feat_ids, r.feat_vals) for r in rows} == {1: ([0, 3], [5.0, 1.0]), 2: ([0, 2], [0.0, 1.0]), 3: ([1], [1.0])}


def test_match_scores_by_hand(spark, small):
    def cosine(a, b):
        x, y = Counter(a), Counter(b)
        size = math.sqrt(sum(n * n for n in x.values()) * sum(n * n for n in y.values()))
        return sum(x[c] * y[c] for c in x) / size if size else 0.0

    groups = {r.query_id: r for r in text_jobs.query_doc_groups(spark, small).collect()}
    got = text_jobs.match_scores(spark, small).collect()
    assert len(got) == 5 * len(groups) > 0
    for r in got:
        g = groups[r.query_id]
        all_cosines = [cosine(g.prefix, t) for t in [g.positive, *g.negatives]]
        total = sum(math.exp(20 * c) for c in all_cosines)
        assert r.text == [g.positive, *g.negatives][r.candidate]
        assert r.cosine == pytest.approx(all_cosines[r.candidate], abs=1e-9)
        assert r.probability == pytest.approx(math.exp(20 * r.cosine) / total)
        assert r.loss == pytest.approx(math.log(total) - 20 * all_cosines[0], abs=1e-9)
