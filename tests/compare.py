"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import contextlib
import datetime as dt
import decimal
import io
import math
import os
import re

import duckdb

TABLES = ("order_lines", "later_lines", "line_files", "model_params", "published_forecasts")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (round(x, 6) if isinstance(x, float) else str(x))) for x in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def rows_equal(spark_rows, duck_rows, rel=1e-6):
    """True when both hold the same rows (ignoring order), floats within ``rel``."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} vs {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b)):
            return False, f"row {i} differs: {a} vs {b}"
    return True, ""


def largest_method(df) -> int:
    """Bytes of the largest method that Spark generates for a query; the JVM compiles none over 8000."""
    adaptive, text = df.sparkSession.conf.get("spark.sql.adaptive.enabled"), io.StringIO()
    df.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        with contextlib.redirect_stdout(text):
            df.select("*").explain("codegen")
    finally:
        df.sparkSession.conf.set("spark.sql.adaptive.enabled", adaptive)
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", text.getvalue())))
