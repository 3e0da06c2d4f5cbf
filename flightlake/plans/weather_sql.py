"""DuckDB reference SQL for the weather jobs."""

from __future__ import annotations

from flightlake.plans import sql_fragments as q

CLEAN_WEATHER_SQL = f"""
SELECT report_id, airport, observation_date, observation_timestamp, temperature_c, wind_speed_kmh, precipitation_mm,
  visibility_km, provider, received_at, CAST(year(observation_date) AS INTEGER) AS year,
  CAST(month(observation_date) AS INTEGER) AS month
FROM ({q.weather_typed()}) AS w WHERE airport IS NOT NULL AND observation_date IS NOT NULL"""

REPORT_QUALITY_SQL = f"""
SELECT airport, count(*) AS reports, count(DISTINCT report_id) AS distinct_reports,
  count(*) FILTER (WHERE observation_timestamp IS NULL) AS unparsed_timestamps,
  count(*) FILTER (WHERE observation_date IS NOT NULL AND observation_timestamp IS NOT NULL
                   AND observation_date <> CAST(observation_timestamp AS DATE)) AS date_mismatches,
  count(*) FILTER (WHERE temperature_c IS NULL OR wind_speed_kmh IS NULL OR precipitation_mm IS NULL OR visibility_km IS NULL)
    AS rows_missing_measure
FROM ({q.weather_typed()}) AS w GROUP BY airport"""

_OBSERVATIONS = f"""
SELECT airport, observation_date, observation_timestamp, temperature_c, wind_speed_kmh, precipitation_mm, visibility_km
FROM (
  SELECT *, row_number() OVER (PARTITION BY airport, observation_date, observation_timestamp
    ORDER BY temperature_c NULLS LAST, wind_speed_kmh NULLS LAST, precipitation_mm NULLS LAST, visibility_km NULLS LAST) AS _rn
  FROM ({q.weather_typed()}) AS w
  WHERE airport IS NOT NULL AND observation_date IS NOT NULL AND observation_timestamp IS NOT NULL) AS r
WHERE _rn = 1"""

_ASOF = f"""
SELECT f.flight_date, f.carrier, f.origin, f.destination, f.sched_dep_minute, f.flight_number, f.cutoff_ts,
  o.observation_timestamp AS weather_observation_ts, o.temperature_c AS weather_temperature_c,
  o.wind_speed_kmh AS weather_wind_speed_kmh, o.precipitation_mm AS weather_precipitation_mm,
  o.visibility_km AS weather_visibility_km
FROM (SELECT *, CAST(flight_date AS TIMESTAMP) + to_minutes(sched_dep_minute - 120) AS cutoff_ts FROM ({q.curated()}) AS c) AS f
ASOF LEFT JOIN ({_OBSERVATIONS}) AS o
  ON f.origin = o.airport AND f.flight_date = o.observation_date AND f.cutoff_ts >= o.observation_timestamp"""

WEATHER_ASOF_SQL = _ASOF

WEATHER_COVERAGE_SQL = f"""
SELECT origin, count(*) AS flights, count(weather_observation_ts) AS with_weather,
  count(weather_observation_ts) / count(*) AS share
FROM ({_ASOF}) AS a GROUP BY origin"""

DELIVERY_LAG_SQL = f"""
SELECT provider, count(*) AS reports, count(observation_timestamp) AS timed_reports,
  avg(date_diff('second', observation_timestamp, received_at) / 60.0) AS avg_lag_minutes,
  count(*) FILTER (WHERE received_at > observation_timestamp + INTERVAL 60 MINUTE) AS late_reports
FROM ({q.weather_typed()}) AS w GROUP BY provider"""
