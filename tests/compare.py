"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from cinerank.plans.reference_sql import reference_sql
from cinerank.sources.tables import SCHEMAS, table_path


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v) for v in r))


def duckdb_rows(data_dir: str, name: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in SCHEMAS:
        con.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{table_path(data_dir, table)}')"
        )
    return con.execute(reference_sql(name)).fetchall()


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_result, data_dir: str, name: str) -> None:
    got = normalise(spark_rows(spark_result))
    want = normalise(duckdb_rows(data_dir, name))
    assert len(got) == len(want), f"{name}: {len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{name}: {g} != {w}"
