"""Run reference SQL in DuckDB over the same Parquet tables and compare results as multisets."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import duckdb

TABLES = ("alerts", "techniques", "report_docs")


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    return v


def _key(row):
    return json.dumps(row, default=str)


def spark_rows(df):
    return df.columns, sorted((tuple(norm(r[c]) for c in df.columns) for r in df.collect()), key=_key)


def duck_rows(con, sql):
    rel = con.sql(sql)
    return rel.columns, sorted((tuple(norm(x) for x in r) for r in rel.fetchall()), key=_key)


def difference(df, con, sql) -> str | None:
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(con, sql)
    if list(scols) != list(dcols):
        return f"columns {scols} != {dcols}"
    if srows != drows:
        only_spark = [r for r in srows if r not in drows][:2]
        only_duck = [r for r in drows if r not in srows][:2]
        return f"{len(srows)} vs {len(drows)} rows; spark only {only_spark}; duckdb only {only_duck}"
    return None
