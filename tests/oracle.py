"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

import glob
import math
import os

import duckdb


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def assert_same(df, data_dir: str, sql: str, digits: int = 9, ordered: bool = False):
    cols, expected = duck(data_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of(df)
    g = [tuple(_norm(v, digits) for v in r) for r in got]
    e = [tuple(_norm(v, digits) for v in r) for r in expected]
    if not ordered:
        g, e = sorted(g, key=_key), sorted(e, key=_key)
    assert len(g) == len(e), (len(g), len(e))
    for a, b in zip(g, e):
        assert a == b, (a, b)
