"""Helpers to compare a job's rows with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from tradelens.sources.tables import SCHEMAS, table_path

SIG_DIGITS = 9


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every raw table under `root` as a view, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    return con


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.{SIG_DIGITS}g}") + 0.0
    if hasattr(v, "is_finite"):  # Decimal
        return _norm(float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def compare(df, con: duckdb.DuckDBPyConnection, sql: str) -> tuple[bool, str]:
    """(equal, message): same columns and the same multiset of normalized rows."""
    got_cols = df.columns
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = normalized(res.fetchall())
    got = normalized(df.collect())
    if got_cols != want_cols:
        return False, f"columns differ: {got_cols} vs {want_cols}"
    if got == want:
        return True, f"{len(got)} rows"
    only_got = [r for r in got if r not in set(want)][:3]
    only_want = [r for r in want if r not in set(got)][:3]
    return False, (f"{len(got)} vs {len(want)} rows; only in job: {only_got}; "
                   f"only in SQL: {only_want}")
