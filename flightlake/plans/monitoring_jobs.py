"""Jobs that watch what models learn from and what they are asked to score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.functions import cutoff_timestamp
from flightlake.operators.asof import weather_asof
from flightlake.operators.drift import input_drift
from flightlake.operators.hindsight import count_marks, known_history
from flightlake.operators.preprocess import assemble_inputs
from flightlake.operators.splits import chronological_split, eligible_rows
from flightlake.plans.features import feature_frame
from flightlake.plans.tables import curated, curated_table, weather
from flightlake.plans.upcoming_jobs import prepare_inference_rows, request_features
from flightlake.schema import CATEGORICAL_FEATURES, HISTORY_GROUPS, NUMERIC_FEATURES
from flightlake.session import new_run_dir

PERIODS = ["year", "month"]


def audit_history(flights: DataFrame) -> DataFrame:
    """Per history group, year and month: the past flights used, and those delivered by the cutoff.

    ``flights`` are curated flights with ``loaded_at``, the time of the first
    delivery that held them.
    """
    spark = flights.sparkSession
    path = new_run_dir(spark, "audit")
    rows = flights.withColumns({"cutoff_ts": cutoff_timestamp("flight_date", "sched_dep_minute"), "labelled": F.col("is_delayed").isNotNull()})
    rows = rows.select("carrier", "origin", "destination", "flight_date", *PERIODS, "labelled", "loaded_at", "cutoff_ts")
    rows.write.parquet(f"{path}/flights")
    rows = spark.read.schema(rows.schema).parquet(f"{path}/flights")
    counts = count_marks(rows.select("loaded_at").distinct(), rows.select("cutoff_ts").distinct())
    counts.write.parquet(f"{path}/deliveries")
    counts = spark.read.parquet(f"{path}/deliveries")
    levels = int(counts.agg(F.max("upto")).first()[0] or 0).bit_length()
    rows = rows.join(counts.toDF("cutoff_ts", "deliveries"), "cutoff_ts").join(counts.toDF("loaded_at", "delivery"), "loaded_at", "left")
    groups = [(prefix.removeprefix("hist_").rstrip("_"), keys) for _, keys, prefix in HISTORY_GROUPS]
    return known_history(rows, groups, PERIODS, levels)


def audit_weather(flights: DataFrame, reports: DataFrame) -> DataFrame:
    """Per year and month: flights with weather at their cutoff, and those whose report had arrived by then."""
    joined = weather_asof(flights, reports, carry=["received_at"])
    return joined.groupBy(F.lit("weather").alias("feature_group"), *PERIODS).agg(
        F.count("*").alias("flights"),
        F.count("weather_observation_ts").alias("records_used"),
        F.count_if(F.col("weather_received_at") <= F.col("cutoff_ts")).alias("records_known"),
    )


def point_in_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the history and weather behind training features had been delivered by each flight's cutoff."""
    flights = curated(spark, data_dir, carry=["loaded_at"])
    return audit_history(flights).unionByName(audit_weather(curated(spark, data_dir), weather(spark, data_dir)))


def scoring_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each input of the flights sent for scoring differs from what models are trained on."""
    flights, reports = curated_table(spark, data_dir), weather(spark, data_dir)
    split, _ = chronological_split(eligible_rows(feature_frame(flights, reports)))
    train = assemble_inputs(split.where(F.col("split") == "train"))
    requests = assemble_inputs(request_features(prepare_inference_rows(spark, data_dir), flights, reports))
    return input_drift(train, requests, CATEGORICAL_FEATURES, NUMERIC_FEATURES)
