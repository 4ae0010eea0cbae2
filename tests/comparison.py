"""Order-insensitive comparison of a Spark result with rows computed by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("fetched_messages", "message_archive", "label_events", "channel_directory", "channel_watchlist",
          "object_listing", "search_requests", "lemma_forms", "stop_terms")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of(records, columns, digits: int) -> list:
    out = [tuple(_norm(r[c], digits) for c in columns) for r in records]
    return sorted(out, key=repr)


def compare(spark_df, sql: str, root: str, digits: int = 9) -> tuple[bool, str]:
    """Whether the Spark result equals the DuckDB result as a multiset of rows
    (doubles to ``digits`` significant digits)."""
    got = [r.asDict(recursive=True) for r in spark_df.collect()]
    columns = spark_df.columns
    con = duck(root)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    expected = [dict(zip(names, r)) for r in res.fetchall()]
    missing = [c for c in columns if c not in names]
    if missing:
        return False, f"columns missing from SQL result: {missing}"
    a, b = rows_of(got, columns, digits), rows_of(expected, columns, digits)
    if a == b:
        return True, f"{len(a)} rows equal"
    sa, sb = set(a), set(b)
    only_a = [x for x in a if x not in sb][:3]
    only_b = [x for x in b if x not in sa][:3]
    return False, f"spark {len(a)} rows, sql {len(b)} rows; only spark: {only_a}; only sql: {only_b}"
