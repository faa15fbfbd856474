"""File sources and sinks on small made-up files, with exact round trips."""

from __future__ import annotations

import os
import tempfile

import pytest

from sparkrec.sources import files


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _write(folder, name, text, encoding="utf-8"):
    path = os.path.join(folder, name)
    with open(path, "w", encoding=encoding) as fh:
        fh.write(text)
    return path


def test_read_delimited_prunes_and_types(spark, folder):
    path = _write(folder, "a.tsv", "1\tx\t2.5\n2\ty\t\n")
    df = files.read_delimited(spark, path, "id long, name string, score double", sep="\t", columns=["id", "score"])
    assert df.columns == ["id", "score"]
    assert sorted((r["id"], r["score"]) for r in df.collect()) == [(1, 2.5), (2, None)]


def test_read_lenient_skips_malformed_latin1(spark, folder):
    # made-up rows: the second has too few fields, the third a non-numeric year
    path = _write(folder, "b.csv", "1;Café;1999\n2;short\n3;Bad;year\n4;Naïve;2001\n", encoding="latin-1")
    df = files.read_lenient(spark, path, "id long, title string, year int")
    assert sorted((r["id"], r["title"]) for r in df.collect()) == [(1, "Café"), (4, "Naïve")]


def test_read_ratings_dump(spark, folder):
    path = _write(folder, "ratings.dat", "1::10::4::978300760\n2::11::5::978302109\n")
    rows = files.read_ratings(spark, path).orderBy("user_id").collect()
    assert [(r["user_id"], r["item_id"], r["rating"]) for r in rows] == [(1, 10, 4.0), (2, 11, 5.0)]
    assert rows[0]["ts"].year == 2000 or rows[0]["ts"].year == 2001


def test_read_with_defaults_fills_and_moves_label(spark, folder):
    path = _write(folder, "c.csv", "1,,0\n,b,1\n")
    df = files.read_with_defaults(spark, path, "n int, s string, y int", {"n": -1, "s": "none"}, label="y")
    assert df.columns == ["n", "s", "label"]
    assert sorted(tuple(r) for r in df.collect()) == [(-1, "b", 1), (1, "none", 0)]


def test_read_json_lines_single_quotes(spark, folder):
    path = _write(folder, "d.json", "{'a': 1, 'b': {'c': 'x'}}\n{\"a\": 2, \"b\": {\"c\": \"y\"}}\n")
    df = files.read_json_lines(spark, path, "a int, b struct<c:string>")
    assert sorted((r["a"], r["b"]["c"]) for r in df.collect()) == [(1, "x"), (2, "y")]


def test_libsvm_round_trip(spark, folder):
    rows = [(1, [7, 3, 7], [0.5, 1.0, 0.25]), (0, [2], [0.125])]
    df = spark.createDataFrame(rows, "label int, feat_ids array<long>, feat_vals array<double>")
    out = os.path.join(folder, "libsvm")
    files.write_libsvm(df.coalesce(1), out)
    parsed, rejected = files.read_libsvm(spark, out)
    got = sorted((r["label"], list(r["ids"]), list(r["vals"])) for r in parsed.collect())
    assert got == sorted((label, ids, vals) for label, ids, vals in rows)
    assert rejected.count() == 0


def test_read_libfm_shares_one_dictionary(spark, folder):
    tr = _write(folder, "train.libfm", "5 1:1 2:1\n0 1:1 3:1\n")
    te = _write(folder, "test.libfm", "-1 2:1 9:1\n")
    df = files.read_libfm(spark, {"train": tr, "test": te})
    rows = {(r["split"], r["label"]): list(r["token_ids"]) for r in df.collect()}
    # '1:1' and '2:1' are on two lines each and come first, then the rest by token text
    assert rows[("train", 1.0)] == [0, 1]
    assert rows[("train", 0.0)] == [0, 2]
    assert rows[("test", 0.0)] == [1, 3]


def test_read_field_features_last_token_wins(spark, folder):
    path = _write(folder, "e.ffm", "1 0:5:1 1:7:0.5 0:6:1\n0 2:9:1\n")
    meta = _write(folder, "fields.csv", "0,10\n1,20\n2,30\n")
    df, sizes = files.read_field_features(spark, path, meta)
    got = sorted((r["label"], list(r["fields"]), list(r["features"])) for r in df.collect())
    assert got == [(0.0, [2], [9]), (1.0, [0, 1], [6, 7])]
    assert sizes.count() == 3


def test_read_query_log_drops_short_lines(spark, folder):
    path = _write(folder, "q.tsv", 'ab\t{"abc": "0.5"}\tabc\tweb\t1\nshort\tline\n')
    df = files.read_query_log(spark, path)
    rows = df.collect()
    assert len(rows) == 1 and rows[0]["title"] == "abc" and rows[0]["label"] == 1


def test_csv_shards_round_trip(spark, folder):
    rows = [([float(i), float(i) / 2], float(i % 2)) for i in range(40)]
    df = spark.createDataFrame(rows, "features array<double>, label double")
    out = os.path.join(folder, "shards")
    files.write_csv_shards(df, out, "features", ["label"], n=4)
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 4
    back = files.read_shards(spark, out, "part-")
    assert sorted((tuple(r["features"]), r["label"]) for r in back.collect()) == sorted(
        (tuple(f), y) for f, y in rows)


def test_materialize_builds_once(spark, folder):
    calls = []

    def build():
        calls.append(1)
        return spark.range(5)

    path = files.materialized_path(folder, "t", ["x"], {"k": 1})
    assert files.materialize(spark, build, path).count() == 5
    assert files.materialize(spark, build, path).count() == 5
    assert len(calls) == 1


def test_model_save_load_round_trip(spark, folder):
    import numpy as np

    params = {"w": np.arange(6.0).reshape(2, 3), "b": np.array([0.5])}
    where = files.save_model(spark, params, os.path.join(folder, "model"), {"epochs": 3}, version="20240301")
    assert where.endswith("/20240301")
    back, meta = files.load_model(spark, where)
    assert np.array_equal(back["w"], params["w"]) and np.array_equal(back["b"], params["b"])
    assert meta == {"epochs": 3}
