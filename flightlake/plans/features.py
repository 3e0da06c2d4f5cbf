"""The feature table: curated flights + point-in-time history + cutoff weather."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.operators.asof import weather_asof
from flightlake.operators.history import history_features
from flightlake.operators.weather import clean_weather
from flightlake.schema import FEATURE_TABLE_SCHEMA, WEATHER_FEATURES, WEATHER_SCHEMA
from flightlake.sources.lake import read_table, write_partitioned
from flightlake.sources.raw import read_raw


def ingest_weather_table(spark: SparkSession, source: str | DataFrame, path: str, source_format: str = "parquet") -> DataFrame:
    """Clean raw weather, replace the weather table at ``path`` and read it back."""
    raw = read_raw(spark, source, source_format) if isinstance(source, str) else source
    write_partitioned(clean_weather(raw), path, replace="all")
    return read_table(spark, path, WEATHER_SCHEMA)


def feature_frame(flights: DataFrame, weather: DataFrame | None) -> DataFrame:
    """Lazy feature table: flights with 12 hist_ columns and 4 weather_ columns."""
    with_history = history_features(flights)
    if weather is None:
        out = with_history.withColumns({c: F.lit(None).cast("double") for c in WEATHER_FEATURES})
    else:
        out = weather_asof(with_history, weather)
    return out.select(*FEATURE_TABLE_SCHEMA.fieldNames())


def write_feature_table(spark: SparkSession, flights: DataFrame, weather: DataFrame | None, path: str) -> DataFrame:
    """Build, write (replacing all earlier contents) and read back the feature table."""
    write_partitioned(feature_frame(flights, weather), path, replace="all")
    return read_table(spark, path, FEATURE_TABLE_SCHEMA)


def read_training_table(spark: SparkSession, path: str, first_date: dt.date | None = None, last_date: dt.date | None = None) -> DataFrame:
    """The stored feature table between two dates, both included; a missing one leaves that side open.

    The range also filters the year/month partitions, so other months are not
    read.  A table that doesn't exist or has no ``is_delayed`` is an error.
    """
    table = spark.read.parquet(path)
    if "is_delayed" not in table.columns:
        raise ValueError(f"{path} has no is_delayed column, so it can't be used for training")
    month = F.col("year") * 100 + F.col("month")
    if first_date is not None:
        table = table.filter((month >= first_date.year * 100 + first_date.month) & (F.col("flight_date") >= F.lit(first_date)))
    if last_date is not None:
        table = table.filter((month <= last_date.year * 100 + last_date.month) & (F.col("flight_date") <= F.lit(last_date)))
    return table
