"""Reports over the run logs and the prediction log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlake.plans.tables import load


def newest_first(df: DataFrame, time_col: str, id_col: str, n: int) -> DataFrame:
    """The newest N rows (ties by larger id) with rank 1 for the newest.

    ``orderBy().limit()`` plans as a per-task top-k; the rank window then runs
    over N rows only.
    """
    order = [F.desc(time_col), F.desc(id_col)]
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def latest_completed(runs: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Per key, the completed run with the latest started_at (ties: larger id)."""
    done = runs.filter(F.col("status") == "completed")
    pick = done.groupBy(*keys).agg(F.max(F.struct("started_at", "id", *[c for c in columns if c not in ("started_at", "id")])).alias("_r"))
    return pick.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in columns])


def latest_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model name, the newest completed training run (the one scoring loads)."""
    runs = load(spark, data_dir, "model_runs")
    return latest_completed(runs, ["model_name"], ["id", "model_version", "started_at", "threshold", "artifact_path"])


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classifier families ranked by the test AUC of their latest completed run."""
    runs = load(spark, data_dir, "model_runs").filter(F.col("model_name") != "duration_regressor")
    latest = latest_completed(runs, ["model_name"], ["id", "model_version", "started_at", "test_rows", "threshold", "metrics_json"])

    def field(name: str) -> Column:
        return F.get_json_object(F.col("metrics_json"), f"$.{name}").try_cast("double")

    scored = latest.select(
        "model_name", "model_version", "started_at", "test_rows", "threshold",
        field("roc_auc").alias("roc_auc"), field("f1_delayed").alias("f1_delayed"),
    )
    w = Window.orderBy(F.desc_nulls_last("roc_auc"), F.asc("model_name"))
    return scored.select(F.row_number().over(w).cast("int").alias("rank"), "*")


def recent_etl_runs(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The newest N ingest runs, newest first."""
    runs = load(spark, data_dir, "etl_runs")
    out = newest_first(runs, "started_at", "id", n)
    return out.select("rank", *runs.columns)


def recent_predictions(spark: SparkSession, data_dir: str, n: int = 200) -> DataFrame:
    """The newest N logged predictions, newest first."""
    log = load(spark, data_dir, "prediction_log")
    out = newest_first(log, "predicted_at", "prediction_id", n)
    return out.select(
        "rank", "prediction_id", "predicted_at", "source", "model_name", "flight_date", "carrier", "origin",
        "destination", "delay_probability", "predicted_delayed",
    )


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged predictions and the share predicted delayed, overall."""
    log = load(spark, data_dir, "prediction_log")
    return summarize_predictions(log, [])


def summarize_predictions(log: DataFrame, keys: list[str]) -> DataFrame:
    """Event count, share predicted delayed and first/last prediction time per group."""
    return log.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("events"),
        F.avg("predicted_delayed").alias("predicted_delayed_share"),
        F.min("predicted_at").alias("first_predicted_at"),
        F.max("predicted_at").alias("last_predicted_at"),
    )


def logged_departure(log: DataFrame) -> Column:
    """A log row's scheduled departure: its ISO flight date plus the HHMM time."""
    hhmm = F.col("scheduled_departure")
    minutes = F.floor(hhmm / 100) * 60 + hhmm % 100
    return F.timestamp_add("MINUTE", minutes, F.try_to_date(F.col("flight_date"), "yyyy-MM-dd").cast("timestamp_ntz"))


def late_predictions_audit(spark: SparkSession, data_dir: str, lead_minutes: int = 120) -> DataFrame:
    """Per model and source: predictions made after the cutoff or after departure."""
    log = load(spark, data_dir, "prediction_log")
    dep = logged_departure(log)
    cutoff = F.timestamp_add("MINUTE", F.lit(-lead_minutes), dep)
    return log.groupBy("model_name", "source").agg(
        F.count(F.lit(1)).alias("predictions"),
        F.count_if(F.col("predicted_at") > cutoff).alias("after_cutoff"),
        F.count_if(F.col("predicted_at") > dep).alias("after_departure"),
    )


def model_run_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed and still-running training runs, with how many of each their model has."""
    runs = load(spark, data_dir, "model_runs").filter(F.col("status").isin("failed", "running"))
    counts = runs.groupBy("model_name").agg(
        F.count_if(F.col("status") == "failed").alias("failed_runs"),
        F.count_if(F.col("status") == "running").alias("running_runs"),
    )
    return runs.join(counts, "model_name").select("model_name", "id", "status", "started_at", "model_version", "error_summary", "failed_runs", "running_runs")
