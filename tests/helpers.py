"""Comparison helpers: multisets of rows with float tolerance, and DuckDB over Parquet tables."""

import math
import os

import duckdb

TABLES = ("feeds", "fetch_ranges", "payloads", "load_rows", "gen_rows", "trans_rows")


def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if hasattr(v, "isoformat"):
        return str(v).replace("T", " ")
    return v


def _key(row):
    return tuple((x is None, type(x).__name__ if x is not None else "", x) for x in row)


def rows(df):
    return sorted([tuple(norm(v) for v in r) for r in df.collect()], key=_key)


def sql_rows(con, sql):
    return sorted([tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()], key=_key)
