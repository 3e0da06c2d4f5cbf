"""Connections, causes of delay and calibration, against brute force and examples."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from flightlake.operators import evaluation as ev
from flightlake.operators.calibration import calibrate, learn_corrections
from flightlake.plans import evaluation_jobs, flight_jobs


def test_causes_add_up_to_the_delays(spark, small_dir):
    found = flight_jobs.delay_cause_breakdown(spark, small_dir)
    sums = {tuple(r)[:3]: (r.n, r.minutes, r.flights) for r in found.groupBy("carrier", "year", "month").agg(F.count("*").alias("n"), F.sum("minutes").alias("minutes"), F.max("delayed_flights").alias("flights")).collect()}
    late = flight_jobs.ingest_flights(spark, small_dir).where("is_delayed = 1").groupBy("carrier", "year", "month").agg(F.sum("arrival_delay_minutes").alias("m"), F.count("*").alias("n"))
    assert {tuple(r)[:3]: (6, pytest.approx(r.m), r.n) for r in late.collect()} == sums


def test_calibration_example_and_its_use(spark):
    rows = [("m", "1", p, y) for p, y in ((0.2, 0), (0.4, 1), (0.6, 0), (0.8, 1))] + [("m", "2", 0.5, 1), ("m", "2", 0.5, 0), ("m", "2", 0.9, None)]
    learned = learn_corrections(spark.createDataFrame(rows, "model_name string, model_version string, delay_probability double, is_delayed int"))
    values = {(r.model_version, r.delay_probability): r.calibrated_probability for r in learned.collect()}
    assert values == {("1", 0.2): 0.0, ("1", 0.4): 0.5, ("1", 0.6): 0.5, ("1", 0.8): 1.0, ("2", 0.5): 0.5}
    scores = spark.createDataFrame([(p,) for p in (0.1, 0.2, 0.5, 0.79, 0.99, None)], "delay_probability double")
    assert [r.calibrated_probability for r in calibrate(scores, learned, "m", "1").orderBy(F.asc_nulls_last("delay_probability")).collect()] == [0.0, 0.0, 0.5, 0.5, 1.0, None]
    assert {r.calibrated_probability for r in calibrate(scores, learned, "m", "9").collect()} == {None}


def test_calibrated_delays_add_up(spark, small_dir):
    found = evaluation_jobs.calibrate_predictions(spark, small_dir)
    sums = found.groupBy("model_name", "model_version").agg(F.sum(F.col("n") * F.col("calibrated_probability")).alias("expected"), F.sum("delayed").alias("delayed"))
    assert all(r.expected == pytest.approx(r.delayed) for r in sums.collect()) and sums.count() > 1


def test_close_scores_spread_over_buckets(spark):
    df = spark.range(20000).select(F.lit("m").alias("g"), (F.lit(0.5) + F.col("id") / 2e7).alias("p"), (F.col("id") % 3 == 0).cast("int").alias("label"))
    counts = ev.score_counts(df, ["g"], "p", "label", buckets=16)
    assert counts.where("pos_below + neg_below <> round((score - 0.5) * 2e7)").count() == 0
