"""Each job against its DuckDB reference SQL on the smallest tables."""

from __future__ import annotations

import pytest

from flightlake.plans import (
    flight_jobs,
    flight_sql,
    weather_jobs,
    weather_sql,
)
from tests.helpers import duckdb_rows, rows_of


@pytest.mark.parametrize("job,sql", [(flight_jobs.ingest_flights, flight_sql.CURATED_FLIGHTS_SQL),
                                     (flight_jobs.history_features, flight_sql.HISTORY_FEATURES_SQL),
                                     (weather_jobs.weather_asof_join, weather_sql.WEATHER_ASOF_SQL),
                                     (flight_jobs.ingest_counts_by_load, flight_sql.INGEST_BALANCE_BY_LOAD_SQL)],
                         ids=["ingest_flights", "history_features", "weather_asof_join", "ingest_counts_by_load"])
def test_odd_tables(spark, data_root, job, sql):
    """The copy of the tables with nulls, repeated rows and repeated keys."""
    odd = f"{data_root}/odd"
    df = job(spark, odd)
    cols, expected = duckdb_rows(odd, sql)
    assert df.columns == cols
    assert rows_of(df) == expected
