"""Comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["meth_calls", "bed_lines", "cpg_sites", "excluded_sites", "input_files",
          "genome_regions", "assembly_lines"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


class Near(float):
    """A number that equals all numbers close to it, as sums depend on the order of their terms."""

    def __eq__(self, other):
        return isinstance(other, (int, float)) and math.isclose(self, other, rel_tol=1e-9, abs_tol=1e-6)

    __hash__ = None


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return Near(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _order(row: tuple) -> tuple:
    """Texts first, then numbers, which DuckDB may return as floating point where Spark has whole ones."""
    number = lambda v: isinstance(v, (int, float)) and not isinstance(v, bool)
    return tuple(str(v) for v in row if v is not None and not number(v)), tuple((v is None, float(v or 0)) for v in row if v is None or number(v))


def rows_of(pdf: pd.DataFrame, cols) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in rec) for rec in pdf[cols].itertuples(index=False, name=None)), key=_order)


def spark_rows(df, cols=None) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.select(*(cols or df.columns)).collect()), key=_order)


def duck_rows(con, sql: str, cols) -> list[tuple]:
    return rows_of(con.execute(sql).df(), cols)


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    differing = [pair for pair in zip(a, b) if pair[0] != pair[1]][:limit]
    return f"len {len(a)} vs {len(b)}; first rows that differ (spark, sql): {differing}"
