"""Weather ingest, weather quality and the cutoff-weather join of flights."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.operators.asof import weather_asof
from flightlake.operators.weather import report_quality
from flightlake.plans.features import ingest_weather_table, read_training_table, write_feature_table
from flightlake.plans.ingest import run_ingest
from flightlake.plans.tables import curated, flight_records, load, weather
from flightlake.schema import HISTORY_COLUMNS, IDENTITY, NUMERIC_FEATURES, WEATHER_FEATURES
from flightlake.session import new_run_dir
from flightlake.sources.logs import etl_runs_log


def ingest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw weather reports, write them partitioned by year/month and read back."""
    out = new_run_dir(spark, "weather")
    return ingest_weather_table(spark, load(spark, data_dir, "weather_reports"), f"{out}/weather")


def weather_report_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airport: reports, re-sends, unparsed timestamps, date mismatches, missing measures."""
    return report_quality(load(spark, data_dir, "weather_reports"))


def weather_asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each curated flight with the latest origin weather known at its cutoff."""
    joined = weather_asof(curated(spark, data_dir), weather(spark, data_dir))
    return joined.select(*IDENTITY, "cutoff_ts", "weather_observation_ts", *WEATHER_FEATURES)


def weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin airport: the share of flights with weather known at their cutoff."""
    joined = weather_asof(curated(spark, data_dir), weather(spark, data_dir))
    agg = joined.groupBy("origin").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count("weather_observation_ts").alias("with_weather"),
    )
    return agg.withColumn("share", F.col("with_weather") / F.col("flights"))


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest flights and weather, then write and read back the feature table."""
    out = new_run_dir(spark, "features")
    result = run_ingest(
        spark,
        flight_records(spark, data_dir),
        out,
        "monthly_file",
        weather_source=load(spark, data_dir, "weather_reports"),
        run_log=etl_runs_log(spark, f"{out}/etl_runs", existing=load(spark, data_dir, "etl_runs")),
        build_features=True,
    )
    from flightlake.schema import FEATURE_TABLE_SCHEMA
    from flightlake.sources.lake import read_table

    return read_table(spark, result.features_path, FEATURE_TABLE_SCHEMA)


def written_features(spark: SparkSession, data_dir: str) -> str:
    """The path of a feature table (flights + history + weather) written under a fresh run folder."""
    out = new_run_dir(spark, "features")
    from flightlake.schema import CURATED_SCHEMA
    from flightlake.sources.lake import read_table, write_partitioned

    write_partitioned(curated(spark, data_dir), f"{out}/curated")
    flights = read_table(spark, f"{out}/curated", CURATED_SCHEMA)
    wx = ingest_weather_table(spark, load(spark, data_dir, "weather_reports"), f"{out}/weather")
    write_feature_table(spark, flights, wx, f"{out}/features")
    return f"{out}/features"


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table, written and read back."""
    return read_training_table(spark, written_features(spark, data_dir))


#: What a training set is read with, besides the year and month of its folder.
TRAINING_COLUMNS = [*IDENTITY, "sched_duration_minutes", "distance", "arrival_delay_minutes", "cancelled", "diverted", "is_delayed",
                    *[c for c in NUMERIC_FEATURES if c in HISTORY_COLUMNS], *WEATHER_FEATURES]


def read_training_features(spark: SparkSession, data_dir: str, first_date: dt.date = dt.date(2025, 6, 15), last_date: dt.date = dt.date(2025, 9, 14)) -> DataFrame:
    """Stored features of the flights of a summer, as a training run reads them."""
    table = read_training_table(spark, written_features(spark, data_dir), first_date, last_date)
    return table.select(*[c for c in TRAINING_COLUMNS if c in table.columns])


#: Where the bands of each measure start.
WEATHER_BANDS = {"visibility_km": [0.0, 1.0, 5.0, 10.0], "precipitation_mm": [0.0, 0.1, 1.0, 4.0], "wind_speed_kmh": [0.0, 15.0, 30.0, 45.0]}


def weather_delay_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay rate by band of the weather known at the cutoff; missing measures have a band of their own."""
    joined = weather_asof(curated(spark, data_dir), weather(spark, data_dir))
    bands = []
    for measure, starts in WEATHER_BANDS.items():
        value = F.col(f"weather_{measure}")
        start = F.lit(None).cast("double")
        for low in starts:
            start = F.when(value >= low, F.lit(low)).otherwise(start)
        bands.append(F.struct(F.lit(measure).alias("measure"), start.alias("band_start")))
    rows = joined.select("is_delayed", F.explode(F.array(*bands)).alias("band"))
    counts = rows.groupBy("band.measure", "band.band_start").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count("is_delayed").alias("labelled"),
        F.count_if(F.col("is_delayed") == 1).alias("delayed"),
    )
    return counts.withColumn("delayed_rate", F.try_divide("delayed", "labelled"))


def weather_delivery_lag(spark: SparkSession, data_dir: str, late_minutes: int = 60) -> DataFrame:
    """Per provider: reports, reports with a parsed timestamp, the mean minutes
    from observation to delivery, and reports delivered more than an hour late."""
    from flightlake.operators.weather import parse_reports

    typed = parse_reports(load(spark, data_dir, "weather_reports"))
    lag = F.timestamp_diff("SECOND", F.col("observation_timestamp"), F.col("received_at")) / 60.0
    late = F.timestamp_add("MINUTE", F.lit(late_minutes), F.col("observation_timestamp"))
    return typed.groupBy("provider").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count("observation_timestamp").alias("timed_reports"),
        F.avg(lag).alias("avg_lag_minutes"),
        F.count_if(F.col("received_at") > late).alias("late_reports"),
    )
