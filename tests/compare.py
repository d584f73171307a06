"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from canteiro.sources.tables import table_path
from canteiro.schemas import TABLES


def duckdb_rows(data_dir: str, sql: str, tables=tuple(TABLES)) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and v == 0.0:
        return 0.0
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, float)):
        return float(v)
    return v


def _sort_key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else str(v)))
                 for v in row)


def _decimals(x: float) -> int:
    for places in range(0, 10):
        if abs(round(x, places) - x) <= 1e-9 * max(1.0, abs(x)):
            return places
    return 10


def _one_unit_apart(a: float, b: float) -> bool:
    """Rounded values one unit apart in their last place (a rounding tie)."""
    places = max(_decimals(a), _decimals(b))
    if places >= 10:
        return False
    unit = 10.0 ** -places
    return abs(abs(a - b) - unit) <= 1e-9 * max(1.0, abs(a))


def _close(a, b, rel: float, absolute: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(a - b) <= max(absolute, rel * max(abs(a), abs(b)))
    return a == b


def compare_rows(spark_df, data_dir: str, sql: str, rel: float = 1e-9, absolute: float = 1e-9,
                 allowed_mismatches: int = 0, ties: bool = True):
    """Assert the Spark frame and the SQL return the same multiset of rows.

    With ``ties``, a rounded value may differ by one unit in its last place:
    a mean that lies on a rounding tie can round either way depending on the
    summation order of the engine.
    """
    s_cols = spark_df.columns
    d_cols, d_rows = duckdb_rows(data_dir, sql)
    assert s_cols == d_cols, f"columns differ:\n spark  {s_cols}\n duckdb {d_cols}"
    s_rows = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_sort_key)
    d_rows = sorted((tuple(_norm(v) for v in r) for r in d_rows), key=_sort_key)
    assert len(s_rows) == len(d_rows), f"row counts differ: spark {len(s_rows)} duckdb {len(d_rows)}"
    bad = []
    for s, d in zip(s_rows, d_rows):
        if not all(_close(a, b, rel, absolute)
                   or (ties and isinstance(a, float) and isinstance(b, float) and _one_unit_apart(a, b))
                   for a, b in zip(s, d)):
            bad.append((s, d))
    assert len(bad) <= allowed_mismatches, f"{len(bad)} rows differ, first: {bad[:3]}"
    return len(s_rows)
