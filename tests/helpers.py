"""Shared test helpers: result normalization and comparison with DuckDB reference SQL."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("invoice_lines", "invoice_exports", "invoice_batches", "return_notes", "product_revisions")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v, places: int = 9):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, Decimal):
        return float(round(v, places)) if v.as_tuple().exponent < -places else v.normalize()
    if isinstance(v, int):
        return Decimal(v).normalize()
    return v


def normalized(rows, places: int = 9) -> Counter:
    return Counter(tuple(norm(v, places) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str):
    return con.execute(sql).fetchall()


def duck_columns(con, sql: str):
    return [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]


def diff(a: Counter, b: Counter, limit: int = 5):
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return only_a, only_b


def assert_same_bag(spark_df, con, sql: str, places: int = 9):
    """The Spark result and the DuckDB result hold the same rows and column names."""
    assert spark_df.columns == duck_columns(con, sql)
    a = normalized(spark_rows(spark_df), places)
    b = normalized(duck_rows(con, sql), places)
    only_spark, only_duck = diff(a, b)
    assert a == b, f"spark-only {only_spark} duck-only {only_duck} (sizes {sum(a.values())} vs {sum(b.values())})"
