"""Comparison of Spark results with DuckDB statements over the same Parquet tables."""

import calendar
import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["log_records", "offset_ledger", "topic_metrics", "stored_messages", "employees",
          "friend_lines", "access_lines", "chunk_rows", "load_manifest", "group_commits"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, source):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 7)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 7)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            return round(v.timestamp() * 1_000_000)
        if source == "spark":
            return round(v.timestamp() * 1_000_000)
        return calendar.timegm(v.timetuple()) * 1_000_000 + v.microsecond
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, source) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), source)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) if not isinstance(x, tuple)
                 else (False, "t", repr(x)) for x in row)


def spark_rows(df):
    return sorted((tuple(_norm(v, "spark") for v in r) for r in df.collect()), key=_key)


def duck_rows(con, sql):
    return sorted((tuple(_norm(v, "duck") for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(df, con, sql, show=5):
    got = spark_rows(df)
    exp = duck_rows(con, sql)
    if got != exp:
        gs, es = set(got), set(exp)
        only_got = [r for r in got if r not in es][:show]
        only_exp = [r for r in exp if r not in gs][:show]
        raise AssertionError(f"rows differ: spark {len(got)} duckdb {len(exp)}\n"
                             f"only spark: {only_got}\nonly duckdb: {only_exp}")
