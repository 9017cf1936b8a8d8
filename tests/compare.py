"""Multiset comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("purchase_lines", "survey_responses", "survey_codebook")


def _norm(value, digits: int = 9):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return ("num", round(float(value), 6))
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", float(f"{value:.{digits}g}"))
    if isinstance(value, int):
        return ("num", float(value)) if abs(value) < 2**53 else ("int", value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, (list, tuple)):
        return ("list", tuple(_norm(v, digits) for v in value))
    return value


def normalize_rows(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_same_rows(spark_df, duck_con, sql: str, digits: int = 9) -> None:
    """Spark result equals the DuckDB result as a multiset, columns by name."""
    rel = duck_con.sql(sql)
    duck_cols = [c for c in rel.columns]
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in duck_cols], (
        spark_df.columns,
        duck_cols,
    )
    left = normalize_rows([tuple(r) for r in spark_df.collect()], digits)
    right = normalize_rows(rel.fetchall(), digits)
    if left != right:
        only_left = list((left - right).items())[:5]
        only_right = list((right - left).items())[:5]
        raise AssertionError(
            f"rows differ: spark-only {sum((left - right).values())}, "
            f"sql-only {sum((right - left).values())}\n"
            f"spark-only sample: {only_left}\nsql-only sample: {only_right}"
        )


def duck_views(data_dir: str):
    """A DuckDB connection with the tables of ``data_dir`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con
