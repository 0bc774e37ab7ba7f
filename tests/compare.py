"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ["obs_raw", "station_lines", "inventory_lines", "country_lines", "element_codes",
          "boundaries", "daily_snapshot"]
SQL_DIR = Path(__file__).resolve().parent.parent / "climalake" / "plans" / "sql"


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute("CREATE VIEW {0} AS SELECT * FROM read_parquet('{1}/{0}.parquet')".format(
            t, base_dir))
    return con.execute(sql).df()


def sql_text(name: str) -> str:
    return (SQL_DIR / (name + ".sql")).read_text(encoding="utf-8")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if v.time() == dt.time(0, 0):
            return v.date().isoformat()
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        v = v.item()
        if isinstance(v, float) and math.isnan(v):
            return None
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def rows(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def assert_same(spark_df, duck_df: pd.DataFrame, tol: float = 1e-9) -> None:
    cols = list(spark_df.columns)
    assert list(duck_df.columns) == cols, (list(duck_df.columns), cols)
    a = rows(spark_df.toPandas(), cols)
    b = rows(duck_df, cols)
    assert len(a) == len(b), "row counts differ: spark %d, oracle %d" % (len(a), len(b))
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q, tol) for p, q in zip(x, y))]
    assert not bad, "first differing rows: %r" % (bad[:3],)
