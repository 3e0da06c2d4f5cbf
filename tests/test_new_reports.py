"""Weather bands, the training reader and dates in parts, with values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from flightlake.plans import weather_jobs
from flightlake.plans.features import read_training_table


def test_weather_bands_count_every_flight_under_each_measure(spark, monkeypatch):
    rows = [(1, 0.0, 4.0, None), (0, 0.99, 3.9, 45.0), (None, 10.0, 0.0, -999.0), (1, 7.0, 0.1, 14.9)]
    flights = spark.createDataFrame(rows, "is_delayed int, weather_visibility_km double, weather_precipitation_mm double, weather_wind_speed_kmh double")
    monkeypatch.setattr(weather_jobs, "curated", lambda *_: None)
    monkeypatch.setattr(weather_jobs, "weather", lambda *_: None)
    monkeypatch.setattr(weather_jobs, "weather_asof", lambda *_: flights)
    found = {(r.measure, r.band_start): (r.flights, r.labelled, r.delayed, r.delayed_rate) for r in weather_jobs.weather_delay_bands(spark, "").collect()}
    assert found == {
        ("visibility_km", 0.0): (2, 2, 1, 0.5), ("visibility_km", 5.0): (1, 1, 1, 1.0), ("visibility_km", 10.0): (1, 0, 0, None),
        ("precipitation_mm", 4.0): (1, 1, 1, 1.0), ("precipitation_mm", 1.0): (1, 1, 0, 0.0), ("precipitation_mm", 0.0): (1, 0, 0, None), ("precipitation_mm", 0.1): (1, 1, 1, 1.0),
        ("wind_speed_kmh", None): (2, 1, 1, 1.0), ("wind_speed_kmh", 45.0): (1, 1, 0, 0.0), ("wind_speed_kmh", 0.0): (1, 1, 1, 1.0),
    }


def test_training_reader_takes_a_range_and_needs_labels(spark, tmp_path):
    days = [dt.date(2025, 1, 31), dt.date(2025, 2, 1), dt.date(2025, 2, 28), dt.date(2025, 3, 1)]
    table = spark.createDataFrame([(d, 1, d.year, d.month) for d in days], "flight_date date, is_delayed int, year int, month int")
    table.write.partitionBy("year", "month").parquet(str(tmp_path / "features"))
    read = lambda *span: sorted(r.flight_date for r in read_training_table(spark, str(tmp_path / "features"), *span).collect())
    assert read() == days and read(days[1], days[2]) == days[1:3] and read(None, days[0]) == days[:1] and read(dt.date(2026, 1, 1)) == []
    table.drop("is_delayed").write.partitionBy("year", "month").parquet(str(tmp_path / "unlabelled"))
    with pytest.raises(ValueError, match="is_delayed"):
        read_training_table(spark, str(tmp_path / "unlabelled"))
