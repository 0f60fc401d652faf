"""Helpers to compare Spark results with DuckDB reference SQL."""

import math
import os

import duckdb

TABLES = ["parcels", "subparcels", "cover_classes", "parishes", "parcel_changes", "field_plots"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _close(a, b, rel=1e-9, abs_=1e-9):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def _prep(v):
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if v is not None and not isinstance(v, (int, float, str, bool, list, tuple)) and hasattr(v, "as_integer_ratio"):
        return float(v)
    if isinstance(v, (list, tuple)):
        return [_prep(x) for x in v]
    return v


def assert_same_rows(spark_df, duck_rows, duck_cols, key=None, rel=1e-9):
    """Same columns, same row count, equal rows matched on ``key`` (or sorted)."""
    assert list(spark_df.columns) == list(duck_cols), (spark_df.columns, duck_cols)
    s_rows = [tuple(_prep(x) for x in r) for r in spark_df.collect()]
    d_rows = [tuple(_prep(x) for x in r) for r in duck_rows]
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    cols = list(duck_cols)
    if key:
        idx = [cols.index(k) for k in key]
        sk = {tuple(r[i] for i in idx): r for r in s_rows}
        dk = {tuple(r[i] for i in idx): r for r in d_rows}
        assert len(sk) == len(s_rows), "duplicate keys in Spark result"
        assert set(sk) == set(dk), (set(sk) ^ set(dk))
        pairs = [(sk[k], dk[k]) for k in dk]
    else:
        keyf = lambda r: tuple((x is None, str(_norm(x))) for x in r)
        pairs = list(zip(sorted(s_rows, key=keyf), sorted(d_rows, key=keyf)))
    bad = []
    for s, d in pairs:
        for c, a, b in zip(cols, s, d):
            if not _close(a, b, rel):
                bad.append((c, a, b, s[:3]))
    assert not bad, bad[:10]


def compare_sql(spark_df, data_dir, sql, key=None, rel=1e-9):
    con = duck(data_dir)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    rows = res.fetchall()
    assert_same_rows(spark_df, rows, cols, key, rel)
