"""Point-in-time history: strictly earlier dates only."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from flightlake.operators.history import daily_outcomes, history_features, probe_history

SCHEMA = ("flight_date date, carrier string, origin string, destination string, sched_dep_minute int, "
          "flight_number string, arrival_delay_minutes double, cancelled int, diverted int, is_delayed int")


def flight(day, delay, carrier="AA", origin="JFK", dest="LAX", minute=600, number=None, cancelled=0):
    label = None if delay is None or cancelled else int(delay >= 15)
    return (dt.date(2025, 1, day), carrier, origin, dest, minute, number, delay, cancelled, 0, label)


def test_route_history_example(spark):
    rows = [flight(1, 90.0, number="1"), flight(1, -5.0, number="2"), flight(2, 25.0), flight(3, 60.0, number="1"),
            flight(3, 20.0, number="2"), flight(3, None, number="3", cancelled=1)]
    out = history_features(spark.createDataFrame(rows, SCHEMA)).orderBy("flight_date", "flight_number").collect()
    day2 = [r for r in out if r.flight_date.day == 2][0]
    assert (day2.hist_route_flights, day2.hist_route_delay_rate, day2.hist_route_avg_delay) == (2, 0.5, 90.0)
    day3 = [r for r in out if r.flight_date.day == 3]
    assert all(r.hist_route_flights == 3 for r in day3)
    assert abs(day3[0].hist_route_delay_rate - 2 / 3) < 1e-12 and day3[0].hist_route_avg_delay == 57.5
    day1 = [r for r in out if r.flight_date.day == 1]
    assert all(r.hist_route_flights == 0 and r.hist_route_delay_rate is None for r in day1)


def test_small_history_is_joined_without_moving_flights(spark):
    flights = spark.createDataFrame([flight(d, 20.0) for d in range(1, 9)], SCHEMA)
    plan = history_features(flights)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("BroadcastHashJoin") == 4 and "SortMergeJoin" not in plan


def test_reverse_route_is_another_route(spark):
    rows = [flight(1, 30.0), flight(2, 30.0, origin="LAX", dest="JFK")]
    out = history_features(spark.createDataFrame(rows, SCHEMA)).filter(F.col("origin") == "LAX").first()
    assert out.hist_route_flights == 0 and out.hist_carrier_flights == 1 and out.hist_dest_flights == 0


def test_later_flights_change_nothing_earlier(spark):
    base = [flight(d, float((d * 37) % 50 - 10), carrier=c, number=str(d)) for d in range(1, 12) for c in ("AA", "UA")]
    later = [flight(d, 300.0, carrier=c, number="x") for d in range(12, 15) for c in ("AA", "UA")]
    a = history_features(spark.createDataFrame(base, SCHEMA))
    b = history_features(spark.createDataFrame(base + later, SCHEMA)).filter(F.col("flight_date") < dt.date(2025, 1, 12))
    key = ["flight_date", "carrier", "flight_number"]
    assert sorted(map(tuple, a.orderBy(*key).collect())) == sorted(map(tuple, b.orderBy(*key).collect()))


def test_daily_outcomes_sum_delayed_minutes_only(spark):
    rows = [flight(1, 90.0, number="1"), flight(1, -5.0, number="2"), flight(1, None, number="3", cancelled=1)]
    out = daily_outcomes(spark.createDataFrame(rows, SCHEMA)).filter(F.col("key_type") == "route").first()
    assert (out.key, out.flights, out.labelled, out.delayed, out.delayed_minutes_sum, out.delayed_minutes_count) == \
        ("JFK-LAX", 3, 2, 1, 90.0, 1)


def test_probe_history_matches_flight_history(spark):
    rows = [flight(d, float((d * 13) % 40 - 5), number=str(d)) for d in range(1, 10)]
    flights = spark.createDataFrame(rows, SCHEMA)
    requests = spark.createDataFrame(
        [(1, dt.date(2025, 1, 5), "AA", "JFK", "LAX"), (2, dt.date(2025, 2, 1), "AA", "JFK", "LAX"),
         (3, None, "AA", "JFK", "LAX"), (4, dt.date(2025, 1, 5), None, "JFK", None)],
        "request_id long, flight_date date, carrier string, origin string, destination string",
    )
    out = {r.request_id: r for r in probe_history(requests, flights).collect()}
    direct = history_features(flights).filter(F.col("flight_date") == dt.date(2025, 1, 5)).first()
    assert out[1].hist_route_flights == direct.hist_route_flights == 4
    assert out[1].hist_route_avg_delay == direct.hist_route_avg_delay
    assert out[2].hist_carrier_flights == 9
    assert out[3].hist_carrier_flights == 0 and out[3].hist_carrier_delay_rate is None
    assert out[4].hist_carrier_flights == 0 and out[4].hist_route_flights == 0 and out[4].hist_origin_flights == 4
