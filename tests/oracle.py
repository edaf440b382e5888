"""Compare a Spark DataFrame with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "icustay_detail",
    "icustay_days",
    "chartevents",
    "labevents",
    "d_chartitems",
    "d_labitems",
    "poe_order",
    "icd9",
    "bmi_lines",
]


def duck(source: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(records, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in records)


def compare(df, sql: str, source: str, digits: int = 6, con=None) -> tuple[Counter, Counter]:
    """Return (rows only in Spark, rows only in DuckDB); both empty when the results agree."""
    con = con or duck(source)
    got = rows_of([tuple(r) for r in df.collect()], digits)
    rel = con.sql(sql)
    assert [c.lower() for c in rel.columns] == [c.lower() for c in df.columns], (rel.columns, df.columns)
    want = rows_of(rel.fetchall(), digits)
    return got - want, want - got
