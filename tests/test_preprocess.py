"""Preprocessing fitted on training rows: fills, vocabularies, scales, encoder."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from flightlake.operators.preprocess import (
    assemble_inputs,
    build_encoder,
    categorical_modes,
    encoded_scales,
    fit_preprocessing,
    numeric_medians,
)


def train_frame(spark):
    rows = [("AA", "JFK", "LAX", 1.0, None), ("AA", "JFK", "SFO", 2.0, None), ("UA", "ORD", "SFO", 3.0, None),
            ("UA", None, "LAX", 10.0, None), (None, "ORD", None, None, None)]
    df = spark.createDataFrame(rows, "carrier string, origin string, destination string, distance double, weather_temperature_c double")
    return df.withColumns({"route": F.concat("origin", F.lit("-"), "destination"),
                           "sched_duration_minutes": F.lit(100.0)})


def test_modes_break_ties_by_code_point(spark):
    modes = {r.feature: r.fill_value for r in categorical_modes(train_frame(spark)).collect()}
    assert modes["carrier"] == "AA" and modes["origin"] == "JFK" and modes["destination"] == "LAX"


def test_exact_median_and_all_null_inputs_dropped(spark):
    med = {r.feature: r.fill_value for r in numeric_medians(train_frame(spark), ["distance", "weather_temperature_c"]).collect()}
    assert med == {"distance": 2.5}


def test_exact_medians_of_many_rows(spark):
    """Odd and even counts, with ties at the middle and without, against the median of all values."""
    rows = spark.range(30001).select(
        (F.xxhash64("id") / 1e6).alias("spread"), (F.xxhash64("id", F.lit(1)) % 5).cast("double").alias("tied"),
        F.when(F.col("id") > 0, F.pow(F.rand(3), 9)).alias("even"), F.when(F.col("id") < 2, F.col("id").cast("double")).alias("two"))
    held = rows.toPandas()
    found = {r["feature"]: (r["count"], r["fill_value"]) for r in numeric_medians(rows, rows.columns).collect()}
    assert found == {c: (held[c].count(), held[c].median()) for c in rows.columns}
    assert numeric_medians(rows.limit(0), rows.columns).count() == 0


def test_encoder_unseen_values_are_all_zero(spark):
    train = assemble_inputs(train_frame(spark))
    prep = fit_preprocessing(train)
    assert prep.vocab["carrier"] == ["AA", "UA"]
    names = prep.encoded_names()
    encoder = build_encoder(prep, train)
    score = spark.createDataFrame([("ZZ", "JFK", "LAX", None)], "carrier string, origin string, destination string, distance double")
    vec = encoder.transform(assemble_inputs(score)).select(vector_to_array("features").alias("v")).first().v
    assert len(vec) == len(names)
    as_dict = dict(zip(names, vec))
    assert as_dict["carrier=AA"] == 0.0 and as_dict["carrier=UA"] == 0.0
    assert as_dict["origin=JFK"] == 1.0 and as_dict["distance"] == 2.5
    missing = spark.createDataFrame([(None,)], "carrier string")
    filled = dict(zip(names, encoder.transform(assemble_inputs(missing)).select(vector_to_array("features")).first()[0]))
    assert filled["carrier=AA"] == 1.0


def test_scales_are_population_deviation(spark):
    train = assemble_inputs(train_frame(spark))
    prep = fit_preprocessing(train)
    scales = dict(zip(prep.encoded_names(), encoded_scales(train, prep)))
    p = 3 / 5
    assert abs(scales["carrier=AA"] - (p * (1 - p)) ** 0.5) < 1e-12
    filled = [1.0, 2.0, 3.0, 10.0, 2.5]
    mean = sum(filled) / 5
    assert abs(scales["distance"] - (sum((x - mean) ** 2 for x in filled) / 5) ** 0.5) < 1e-12
    assert scales["sched_duration_minutes"] == 1.0
    assert "month" not in scales
