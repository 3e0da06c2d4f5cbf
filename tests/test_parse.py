"""Parsing rules for codes, numbers, flags, times, dates and durations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from flightlake import functions as fx


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_hhmm_minutes(spark):
    values = ["830", "0830", "8:30", "830.0", "0", "2400", "30", "2359", "9999", "8300", "2575", "abc", "", None,
              "8 30", "-100", " 0830\t", "830.5", "2401"]
    expected = [510, 510, 510, 510, 0, 0, 30, 1439, None, None, None, None, None, None, None, None, 510, None, None]
    assert one_column(spark, values, fx.hhmm_minutes) == expected


def test_flight_dates(spark):
    values = ["2026-03-01", "2026/03/01", "3/1/2026", "2025/3/1", " 2025-03-01 ", "garbage", "", None, "2025-02-30",
              "2025/13/1", "TBD", "31.12.2025", "12025-01-01"]
    march = dt.date(2026, 3, 1)
    expected = [march, march, march, dt.date(2025, 3, 1), dt.date(2025, 3, 1)] + [None] * 8
    assert one_column(spark, values, fx.flight_date) == expected


def test_codes_keep_inner_characters(spark):
    values = [" aa ", "\tAa", "AA", "", "   ", None, "a b"]
    assert one_column(spark, values, fx.normalize_code) == ["AA", "AA", "AA", None, None, None, "A B"]


def test_numbers_and_outcomes(spark):
    values = ["-7.00", "-7", " 12 ", "+3.5", ".5", "NaN", "nan", "null", "NONE", "NA", "inf", "1O", "late", "", None, "5d"]
    numbers = one_column(spark, values, fx.parse_number)
    assert numbers == [-7.0, -7.0, 12.0, 3.5, 0.5] + [None] * 11
    outcomes = one_column(spark, values, fx.delay_outcome)
    assert outcomes == ["number"] * 5 + ["missing"] * 4 + ["invalid"] * 4 + ["missing", "missing", "invalid"]


def test_flags_and_distance(spark):
    flags = ["0", "0.00", "1.0", "1", "true", "Y", "false", "", None, "2"]
    assert one_column(spark, flags, fx.flag) == [0, 0, 1, 1, 0, 0, 0, 0, 0, 1]
    assert one_column(spark, ["899.00", "-5", "", "x"], fx.nonnegative_number) == [899.0, None, None, None]


def test_scheduled_duration(spark):
    df = spark.createDataFrame(
        [(510, 690, None), (1400, 100, None), (510, 690, 200.0), (None, 690, None), (600, 600, None), (600, 700, 0.0)],
        "dep int, arr int, explicit double",
    )
    got = [r[0] for r in df.select(fx.scheduled_duration("dep", "arr", "explicit")).collect()]
    assert got == [180.0, 140.0, 200.0, None, 1440.0, 100.0]


def test_label_cutoff_and_calendar(spark):
    df = spark.createDataFrame(
        [(14.9, 0, 0, dt.date(2025, 3, 7), 300), (15.0, 0, 0, dt.date(2025, 3, 7), 60), (-10.0, 0, 0, None, 0),
         (99.0, 1, 0, dt.date(2025, 3, 8), 900), (None, 0, 0, dt.date(2025, 3, 9), 1439)],
        "delay double, cancelled int, diverted int, d date, m int",
    )
    out = df.select(
        fx.delay_label("delay", "cancelled", "diverted").alias("label"),
        fx.cutoff_timestamp("d", "m").alias("cutoff"),
        *[v.alias(k) for k, v in fx.calendar_columns("d", "m", F.lit("A"), F.lit("B")).items()],
    ).collect()
    assert [r.label for r in out] == [0, 1, 0, None, None]
    assert out[0].cutoff == dt.datetime(2025, 3, 7, 3, 0)
    assert out[1].cutoff == dt.datetime(2025, 3, 6, 23, 0)
    assert (out[0].day_of_week, out[0].is_weekend) == (5.0, 0.0)
    assert (out[3].day_of_week, out[3].is_weekend) == (6.0, 1.0)
    assert (out[4].day_of_week, out[4].is_weekend) == (7.0, 1.0)
    assert out[2].is_weekend == 0.0 and out[2].day_of_week is None
    assert out[1].dep_hour == 1.0 and out[0].route == "A-B"


def test_schedule_format(spark):
    df = spark.createDataFrame([(510,), (0,), (None,), (1439,)], "m int")
    got = df.select(fx.minutes_to_hhmm("m"), fx.minutes_label("m")).collect()
    assert [tuple(r) for r in got] == [(830, "08:30"), (0, "00:00"), (None, "?"), (2359, "23:59")]
