"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duck_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if v is None or (isinstance(v, float) and np.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def _close(a, b, rtol, atol) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rtol, atol) for x, y in zip(a, b))
    if isinstance(a, (float, np.floating)) or isinstance(b, (float, np.floating)):
        try:
            return bool(np.isclose(float(a), float(b), rtol=rtol, atol=atol))
        except (TypeError, ValueError):
            return False
    if hasattr(a, "item"):
        a = a.item()
    if hasattr(b, "item"):
        b = b.item()
    return a == b


def compare(spark_df, con, sql: str, key=None, rtol=1e-6, atol=1e-9, max_report=5):
    """Return a list of mismatch descriptions (empty when the results agree)."""
    got = spark_df.toPandas()
    exp = con.execute(sql).df()
    problems = []
    if list(got.columns) != list(exp.columns):
        problems.append(f"columns differ: {list(got.columns)} vs {list(exp.columns)}")
        common = [c for c in exp.columns if c in got.columns]
        got, exp = got[common], exp[common]
    if len(got) != len(exp):
        problems.append(f"row counts differ: spark {len(got)} vs duckdb {len(exp)}")
    cols = list(exp.columns)
    if not key:
        key = [c for c in cols if not pd.api.types.is_float_dtype(exp[c])] or cols
    key = list(key)

    def keyed(df):
        rows = {}
        for rec in df.to_dict("records"):
            k = tuple(_norm(rec[c]) for c in key)
            rows.setdefault(k, []).append(rec)
        return rows

    g, e = keyed(got), keyed(exp)
    missing = [k for k in e if k not in g]
    extra = [k for k in g if k not in e]
    if missing:
        problems.append(f"{len(missing)} keys missing, e.g. {missing[:max_report]}")
    if extra:
        problems.append(f"{len(extra)} unexpected keys, e.g. {extra[:max_report]}")
    bad = 0
    for k, erows in e.items():
        grows = g.get(k)
        if not grows:
            continue
        for er, gr in zip(erows, grows):
            for c in cols:
                if not _close(gr[c], er[c], rtol, atol):
                    bad += 1
                    if bad <= max_report:
                        problems.append(f"key {k} column {c}: spark {gr[c]!r} vs duckdb {er[c]!r}")
    if bad > max_report:
        problems.append(f"... {bad} differing cells in total")
    return problems
