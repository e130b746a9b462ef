"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "user_behavior",
    "check_in_messages",
    "student_lines",
    "event_lines",
    "text_lines",
    "kv_changes",
)


def duckdb_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    exprs = []
    for c, t in zip(cols, rel.types):
        q = '"' + c + '"'
        exprs.append(f"epoch_us({q}) AS {q}" if str(t).startswith("TIMESTAMP") else q)
    rel = rel.select(", ".join(exprs))
    return cols, [tuple(_norm(v) for v in row) for row in rel.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    from pyspark.sql import functions as F
    from pyspark.sql.types import TimestampNTZType, TimestampType

    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (TimestampType, TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    rows = df.select(*cols).collect()
    return df.columns, [tuple(_norm(v) for v in r) for r in rows]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", int(round(v.timestamp() * 1_000_000)))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, (float, np.floating, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _key(row):
    return repr(row)


def assert_same(df, sql: str, base_dir: str) -> int:
    """Assert equal columns and equal multisets of rows; return the row count."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, base_dir)
    assert s_cols == d_cols, f"columns differ: spark {s_cols} duckdb {d_cols}"
    s_sorted = sorted(s_rows, key=_key)
    d_sorted = sorted(d_rows, key=_key)
    if s_sorted != d_sorted:
        s_set = {}
        for r in s_rows:
            s_set[r] = s_set.get(r, 0) + 1
        d_set = {}
        for r in d_rows:
            d_set[r] = d_set.get(r, 0) + 1
        only_s = [r for r in s_set if s_set[r] != d_set.get(r, 0)][:5]
        only_d = [r for r in d_set if d_set[r] != s_set.get(r, 0)][:5]
        raise AssertionError(
            f"rows differ: spark {len(s_rows)} duckdb {len(d_rows)}\n"
            f"spark-only sample {only_s}\nduckdb-only sample {only_d}"
        )
    return len(s_rows)
