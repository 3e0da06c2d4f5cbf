"""Chronological splits by distinct dates and the seeded exact cap."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flightlake.operators.splits import SplitError, cap_rows, chronological_split, eligible_rows, split_sizes

ROWS = "flight_date date, carrier string, origin string, destination string, sched_dep_minute int, flight_number string"


def days(spark, n, per_day=3):
    start = dt.date(2025, 1, 1)
    rows = [(start + dt.timedelta(days=d), "AA", "JFK", "LAX", 60 * k, str(k)) for d in range(n) for k in range(per_day)]
    return spark.createDataFrame(rows, ROWS)


@pytest.mark.parametrize("n,sizes", [(12, (8, 2, 2)), (20, (14, 3, 3)), (30, (22, 4, 4)), (3, (1, 1, 1))])
def test_split_sizes(n, sizes):
    assert split_sizes(n) == sizes


def test_too_few_dates():
    with pytest.raises(SplitError):
        split_sizes(2)


def test_split_is_ordered_and_disjoint(spark):
    split, bounds = chronological_split(days(spark, 20))
    ranges = {r.split: (r.lo, r.hi, r.n) for r in split.groupBy("split").agg(
        F.min("flight_date").alias("lo"), F.max("flight_date").alias("hi"), F.countDistinct("flight_date").alias("n")).collect()}
    assert ranges["train"][2] == 14 and ranges["validation"][2] == 3 and ranges["test"][2] == 3
    assert ranges["train"][1] < ranges["validation"][0] and ranges["validation"][1] < ranges["test"][0]
    with pytest.raises(SplitError):
        chronological_split(days(spark, 2))


def test_eligibility(spark):
    df = spark.createDataFrame([(0, 0, 1), (1, 0, None), (0, 1, None), (0, 0, None), (None, 0, 0)],
                               "cancelled int, diverted int, is_delayed int")
    assert eligible_rows(df).count() == 1


def test_cap_is_exact_repeatable_and_partition_free(spark):
    rows = days(spark, 50, per_day=10)
    capped, before = cap_rows(rows, 100, seed=42)
    a = [tuple(r) for r in capped.collect()]
    b = [tuple(r) for r in cap_rows(rows.repartition(7), 100, seed=42)[0].collect()]
    assert before == 500 and len(a) == 100 and len(set(a)) == 100 and a == b
    assert [r[0] for r in a] == sorted(r[0] for r in a)
    other = {tuple(r) for r in cap_rows(rows, 100, seed=7)[0].collect()}
    assert other != set(a)
    whole, n = cap_rows(rows, 0)
    assert whole.count() == 500 and cap_rows(rows, 1000)[0].count() == 500
