"""Hindsight audit and input drift, against brute force and hand-computed values."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from flightlake.operators.drift import input_drift
from flightlake.operators.hindsight import count_marks
from flightlake.plans import monitoring_jobs as jobs
from flightlake.plans.monitoring_jobs import audit_history

DAY = dt.datetime(2025, 1, 30)


def test_marks_are_counted_up_to_each_time(spark):
    marks = [DAY + dt.timedelta(hours=h) for h in (0, 5, 5, 30, 100)]
    moments = [DAY + dt.timedelta(hours=h) for h in (-3, 0, 4, 5, 31, 99, 500)]
    found = count_marks(spark.createDataFrame([(m,) for m in marks] + [(None,)], "t timestamp_ntz"), spark.createDataFrame([(m,) for m in moments], "t timestamp_ntz"))
    truth = {t: len({m for m in marks if m <= t}) for t in marks + moments}
    assert {r["at"]: r["upto"] for r in found.collect()} == truth


def test_history_audit_equals_brute_force(spark):
    draw = random.Random(4)
    rows = []
    for _ in range(400):
        day = draw.randrange(12)
        # Some flights come days late, some (made up for the test) before they have flown.
        loaded = None if draw.random() < 0.05 else DAY + dt.timedelta(hours=draw.randrange(-20, 400, 7))
        rows.append(((DAY + dt.timedelta(days=day)).date(), draw.choice("AB"), draw.choice("XYZ"), draw.choice("XYZ"), draw.randrange(1440), draw.choice([0, 1, None]), loaded))
    flights = spark.createDataFrame(rows, "flight_date date, carrier string, origin string, destination string, sched_dep_minute int, is_delayed int, loaded_at timestamp_ntz")
    found = audit_history(flights.selectExpr("*", "year(flight_date) AS year", "month(flight_date) AS month"))
    keys = {"carrier": lambda r: r[1], "route": lambda r: r[2:4], "origin": lambda r: r[2], "dest": lambda r: r[3]}
    truth = Counter()
    for name, key in keys.items():
        for late in rows:
            cutoff = dt.datetime.combine(late[0], dt.time()) + dt.timedelta(minutes=late[4] - 120)
            past = [r for r in rows if key(r) == key(late) and r[0] < late[0] and r[5] is not None]
            at = (name, late[0].year, late[0].month)
            truth[(*at, "flights")] += 1
            truth[(*at, "used")] += len(past)
            truth[(*at, "known")] += sum(r[6] is not None and r[6] <= cutoff for r in past)
    for r in found.collect():
        at = (r.feature_group, r.year, r.month)
        assert (r.flights, r.records_used, r.records_known) == (truth[(*at, "flights")], truth[(*at, "used")], truth[(*at, "known")])
    assert found.count() == len({k[:3] for k in truth})


def test_audit_agrees_with_the_features(spark, small_dir):
    from flightlake.plans.flight_jobs import history_features
    from flightlake.plans.weather_jobs import weather_asof_join

    found = {(r.feature_group, r.year, r.month): r for r in jobs.point_in_time_audit(spark, small_dir).collect()}
    history = history_features(spark, small_dir).groupBy("flight_date").agg({"hist_dest_flights": "sum", "carrier": "count"}).collect()
    used, flights = Counter(), Counter()
    for r in history:
        used[r.flight_date.month] += r["sum(hist_dest_flights)"]
        flights[r.flight_date.month] += r["count(carrier)"]
    assert {m: found["dest", 2025, m].records_used for m in used} == used
    assert {m: found["weather", 2025, m].flights for m in flights} == flights
    seen = weather_asof_join(spark, small_dir).where("weather_observation_ts is not null").count()
    assert sum(r.records_used for k, r in found.items() if k[0] == "weather") == seen
    assert all(r.records_known <= r.records_used for r in found.values())


def test_drift_by_hand(spark):
    schema = "code string, size double, hours double, gone double"
    train = spark.createDataFrame([("a", 1.0, 4.0, None), ("b", 3.0, None, None), (None, None, 8.0, None)], schema)
    asked = spark.createDataFrame([("a", 0.5, None, 1.0), ("c", 3.0, None, 2.0), ("c", 9.0, None, None), (None, None, None, None)], schema)
    found = {r.feature: tuple(r)[1:] for r in input_drift(train, asked, ["code"], ["size", "hours", "gone"]).collect()}
    assert found == {
        "code": (1 / 3, 0.25, None, None, 2 / 3),
        "size": (1 / 3, 0.25, 2.0, 12.5 / 3, 2 / 3),
        "hours": (1 / 3, 1.0, 6.0, None, None),
        "gone": (1.0, 0.5, None, 1.5, 1.0),
    }


def test_drift_covers_all_inputs(spark, small_dir):
    found = jobs.scoring_input_drift(spark, small_dir).collect()
    assert len(found) == 21
    assert all(0 <= r[c] <= 1 for r in found for c in ("train_null_share", "request_null_share", "unseen_share") if r[c] is not None)
