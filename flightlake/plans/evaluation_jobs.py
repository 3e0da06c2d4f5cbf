"""Evaluation of logged predictions against realised outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.operators import evaluation as ev
from flightlake.operators.calibration import learn_corrections
from flightlake.plans.tables import curated_table, load
from flightlake.session import new_run_dir

MODEL_KEYS = ["model_name", "model_version"]


def match_predictions(log: DataFrame, flights: DataFrame) -> DataFrame:
    """Pair each logged prediction with every labelled flight it scored.

    The equi-join on (date, carrier, origin, destination, departure minute)
    is shuffle-joined (or broadcast when AQE measures one side small); the key
    includes date and minute, so no airport can skew it.
    """
    hhmm = F.col("scheduled_departure")
    left = log.select(
        "prediction_id", "model_name", "model_version", "source", "predicted_at",
        F.try_to_date(F.col("flight_date"), "yyyy-MM-dd").alias("flight_date"),
        "carrier", "origin", "destination",
        (F.floor(hhmm / 100) * 60 + hhmm % 100).cast("int").alias("sched_dep_minute"),
        "delay_probability", "predicted_delayed", "expected_delay_minutes",
    )
    right = flights.filter(F.col("is_delayed").isNotNull()).select(
        "flight_date", "carrier", "origin", "destination", "sched_dep_minute", "flight_number",
        "is_delayed", "arrival_delay_minutes",
    )
    keys = ["flight_date", "carrier", "origin", "destination", "sched_dep_minute"]
    return left.join(right, keys, "inner").select(
        "prediction_id", "flight_number", "model_name", "model_version", "source", "predicted_at", "flight_date",
        "delay_probability", "predicted_delayed", "expected_delay_minutes", "is_delayed", "arrival_delay_minutes",
    )


def pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged predictions paired with realised outcomes."""
    return match_predictions(load(spark, data_dir, "prediction_log"), curated_table(spark, data_dir))


def match_predictions_to_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged prediction with the realised outcome of the flight it scored."""
    return pairs(spark, data_dir)


def model_thresholds(runs: DataFrame) -> DataFrame:
    """Per model name and version, the threshold of its latest completed run."""
    done = runs.filter(F.col("status") == "completed")
    pick = done.groupBy(*MODEL_KEYS).agg(F.max(F.struct("started_at", "id", "threshold")).alias("_r"))
    return pick.select(*MODEL_KEYS, F.col("_r.threshold").alias("run_threshold"))


def calibrate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model version, the true delay probability behind each logged score; stored by model for scoring to load."""
    path = new_run_dir(spark, "calibration")
    learn_corrections(pairs(spark, data_dir)).write.partitionBy(*MODEL_KEYS).parquet(path)
    schema = "delay_probability double, n long, delayed long, calibrated_probability double, model_name string, model_version string"
    return spark.read.schema(schema).parquet(path).select(*MODEL_KEYS, "delay_probability", "n", "delayed", "calibrated_probability")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix and rates per logged model version at its threshold."""
    p = pairs(spark, data_dir)
    th = model_thresholds(load(spark, data_dir, "model_runs"))
    with_th = p.join(th, MODEL_KEYS, "left").withColumn("_t", F.coalesce(F.col("run_threshold"), F.lit(0.5)))
    return ev.confusion(with_th, MODEL_KEYS, F.col("_t"))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC per logged model version."""
    return ev.roc_auc(pairs(spark, data_dir), MODEL_KEYS)


def choose_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-F1 decision threshold per logged model version."""
    p = pairs(spark, data_dir)
    n = p.groupBy(*MODEL_KEYS).agg(F.count(F.lit(1)).alias("n"))
    best = ev.best_threshold(p, MODEL_KEYS)
    return n.join(best, MODEL_KEYS, "left").select(*MODEL_KEYS, "n", "threshold", "best_f1")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of logged conditional delay minutes against realised minutes."""
    p = pairs(spark, data_dir)
    ok = (F.col("is_delayed") == 1) & F.col("source").isin("feed", "batch") & F.col("expected_delay_minutes").isNotNull()
    q = p.withColumn("_est", F.when(ok, F.col("expected_delay_minutes")))
    return ev.regression_errors(q, MODEL_KEYS, "_est", "arrival_delay_minutes")


def evaluate_logged_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model version and source: logged accuracy, mean probability, delayed rate, AUC."""
    keys = MODEL_KEYS + ["source"]
    p = pairs(spark, data_dir)
    agg = p.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("predicted_delayed") == F.col("is_delayed")).cast("double")).alias("logged_accuracy"),
        F.avg("delay_probability").alias("mean_probability"),
        F.avg(F.col("is_delayed").cast("double")).alias("delayed_rate"),
    )
    auc = ev.roc_auc(p, keys).select(*keys, "roc_auc")
    return agg.join(auc, keys, "left")


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted probability against observed delay rate in ten bands per model."""
    p = pairs(spark, data_dir)
    bucket = F.least(F.floor(F.col("delay_probability") * 10), F.lit(9)).cast("int")
    return p.groupBy("model_name", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("delay_probability").alias("mean_probability"),
        F.avg(F.col("is_delayed").cast("double")).alias("observed_rate"),
    )


def model_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's mean predicted probability against the observed rate per month."""
    p = pairs(spark, data_dir)
    agg = p.groupBy("model_name", F.year("flight_date").alias("year"), F.month("flight_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("delay_probability").alias("mean_probability"),
        F.avg(F.col("is_delayed").cast("double")).alias("observed_rate"),
    )
    return agg.withColumn("gap", F.col("mean_probability") - F.col("observed_rate"))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binned ROC AUC per logged model version."""
    return ev.binned_roc_auc(pairs(spark, data_dir), MODEL_KEYS)
