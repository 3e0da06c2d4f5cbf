"""Backward as-of join of flights to weather known at the cutoff."""

from __future__ import annotations

import datetime as dt
import random

from flightlake.operators.asof import weather_asof

FLIGHTS = "flight_id long, origin string, flight_date date, sched_dep_minute int"
WEATHER = ("airport string, observation_date date, observation_timestamp timestamp_ntz, temperature_c double, "
           "wind_speed_kmh double, precipitation_mm double, visibility_km double")


def test_observation_reaches_only_later_cutoffs(spark):
    d = dt.date(2025, 3, 7)
    flights = spark.createDataFrame([(1, "JFK", d, 300), (2, "JFK", d, 900), (3, "LAX", d, 900)], FLIGHTS)
    weather = spark.createDataFrame(
        [("JFK", d, dt.datetime(2025, 3, 7, 4, 0), 21.0, 5.0, 0.0, 10.0),
         ("JFK", d + dt.timedelta(days=1), dt.datetime(2025, 3, 8, 1, 0), 30.0, 5.0, 0.0, 10.0)],
        WEATHER,
    )
    out = {r.flight_id: r for r in weather_asof(flights, weather).collect()}
    assert out[1].weather_temperature_c is None and out[1].cutoff_ts == dt.datetime(2025, 3, 7, 3, 0)
    assert out[2].weather_temperature_c == 21.0 and out[2].weather_observation_ts == dt.datetime(2025, 3, 7, 4, 0)
    assert out[3].weather_temperature_c is None


def test_ties_and_previous_day_cutoffs(spark):
    d = dt.date(2025, 3, 7)
    flights = spark.createDataFrame([(1, "JFK", d, 60), (2, "JFK", d, 600)], FLIGHTS)
    weather = spark.createDataFrame(
        [("JFK", d, dt.datetime(2025, 3, 6, 22, 0), 5.0, 1.0, 0.0, 9.0),
         ("JFK", d, dt.datetime(2025, 3, 7, 7, 0), 12.0, None, 0.0, 9.0),
         ("JFK", d, dt.datetime(2025, 3, 7, 7, 0), 12.0, 3.0, 0.0, 9.0),
         ("JFK", d, dt.datetime(2025, 3, 7, 7, 0), 15.0, 1.0, 0.0, 9.0)],
        WEATHER,
    )
    out = {r.flight_id: r for r in weather_asof(flights, weather).collect()}
    assert out[1].weather_temperature_c == 5.0
    assert (out[2].weather_temperature_c, out[2].weather_wind_speed_kmh) == (12.0, 3.0)


def brute_force(flights, weather):
    result = {}
    for fid, origin, d, minute in flights:
        cutoff = dt.datetime.combine(d, dt.time()) + dt.timedelta(minutes=minute - 120)
        cands = [w for w in weather if w[0] == origin and w[1] == d and w[2] is not None and w[2] <= cutoff]
        if not cands:
            result[fid] = None
            continue
        latest = max(w[2] for w in cands)
        tied = [w for w in cands if w[2] == latest]
        best = min(tied, key=lambda w: tuple((v is None, v if v is not None else 0.0) for v in w[3:]))
        result[fid] = (latest, *best[3:])
    return result


def test_matches_brute_force_and_keeps_every_flight(spark):
    rng = random.Random(7)
    days = [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(4)]
    flights = [(i, rng.choice("ABC"), rng.choice(days), rng.randrange(0, 1440)) for i in range(400)]
    weather = []
    for _ in range(120):
        d = rng.choice(days)
        stamp = dt.datetime.combine(d, dt.time()) + dt.timedelta(minutes=rng.randrange(-240, 1500))
        weather.append((rng.choice("ABC"), d, stamp, float(rng.randrange(3)), rng.choice([None, 1.0, 2.0]), 0.0, 5.0))
    weather.append(("A", days[0], None, 1.0, 1.0, 1.0, 1.0))
    got = weather_asof(spark.createDataFrame(flights, FLIGHTS), spark.createDataFrame(weather, WEATHER)).collect()
    assert len(got) == len(flights)
    expected = brute_force(flights, weather)
    for r in got:
        want = expected[r.flight_id]
        have = None if r.weather_observation_ts is None else (
            r.weather_observation_ts, r.weather_temperature_c, r.weather_wind_speed_kmh, r.weather_precipitation_mm,
            r.weather_visibility_km)
        assert have == want, r.flight_id
