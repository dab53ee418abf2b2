"""Comparison helpers: run plain SQL with DuckDB and compare row multisets."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter
from decimal import Decimal


def duckdb_rows(sql: str, tables_dir: str):
    import duckdb

    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return round(float(v), 4)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 4)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def normalized(rows, cols=None):
    out = []
    for r in rows:
        vals = [r[c] for c in cols] if cols is not None and hasattr(r, "asDict") else list(r)
        out.append(tuple(_norm(v) for v in vals))
    return Counter(out)


def assert_same(spark_df, sql: str, tables_dir: str):
    cols, expected = duckdb_rows(sql, tables_dir)
    assert spark_df.columns == cols, f"columns differ: {spark_df.columns} vs {cols}"
    got = normalized(spark_df.collect(), cols)
    want = normalized(expected)
    only_got = got - want
    only_want = want - got
    assert not only_got and not only_want, (
        f"rows differ: {sum(only_got.values())} only in Spark, {sum(only_want.values())} only in SQL; "
        f"e.g. spark {list(only_got)[:3]} sql {list(only_want)[:3]}")
