"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("price_files", "price_lines", "company_meta", "splits")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the delivery tables of ``folder`` as views."""
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist(), digits)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def normalise(records, digits: int = 9) -> list[tuple]:
    """Rows as sorted tuples, floats rounded, NaN as null."""
    return sorted((tuple(_norm(v, digits) for v in r) for r in records), key=_key)


def spark_rows(sdf, digits: int = 9) -> list[tuple]:
    return normalise([tuple(r) for r in sdf.collect()], digits)


def duck_rows(con, sql: str, columns, dates=(), digits: int = 9) -> list[tuple]:
    """Run ``sql`` and return ``columns`` as normalised rows; ``dates`` are DATE columns."""
    pdf = con.execute(sql).df()
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        row = []
        for c, v in zip(columns, rec):
            if c in dates and v is not None and not (isinstance(v, float) and math.isnan(v)):
                if isinstance(v, (pd.Timestamp, dt.datetime)):
                    v = v.date()
                elif pd.isna(v):
                    v = None
            row.append(v)
        out.append(tuple(row))
    return normalise(out, digits)
