"""Comparison helpers shared by the tests: Spark results against DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

FEED_TABLES = ("maestro", "ventas", "stock", "landing_files")


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with the feed tables of ``root`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01")) if v == v else "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_value(x):
    if isinstance(x, float):
        return float(f"{x:.6g}")
    return x


def _key(row):
    return tuple((x is None, str(type(x)), _sort_value(x) if x is not None else 0) for x in row)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def rows_match(a: list[tuple], b: list[tuple]) -> bool:
    return len(a) == len(b) and all(
        len(x) == len(y) and all(_same(p, q) for p, q in zip(x, y)) for x, y in zip(a, b))


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, root: str, sql: str, max_show: int = 5) -> None:
    """Spark DataFrame and DuckDB SQL return the same bag of rows and columns."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(root, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    a, b = normalized(s_rows), normalized(d_rows)
    if not rows_match(a, b):
        sa, sb = set(a), set(b)
        only_s = [r for r in a if r not in sb][:max_show]
        only_d = [r for r in b if r not in sa][:max_show]
        raise AssertionError(
            f"rows differ: spark {len(a)} vs duckdb {len(b)}\n"
            f"only in spark: {only_s}\nonly in duckdb: {only_d}")
