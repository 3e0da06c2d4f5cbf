"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["flight_records", "weather_reports", "upcoming_flights", "prediction_log", "model_runs", "etl_runs"]


def normalise(value, digits: int = 6):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, digits)
    if hasattr(value, "item") and not isinstance(value, (dt.date, dt.datetime)):
        return value.item()
    return value


def sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in r) for r in df.collect()), key=sort_key)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    result = con.execute(sql).fetchall()
    cols = [c[0] for c in con.description]
    return cols, sorted((tuple(normalise(v) for v in r) for r in result), key=sort_key)
