"""DuckDB reference SQL for the scoring-request jobs."""

from __future__ import annotations

from flightlake.plans import sql_fragments as q

_PREPARED = f"""
SELECT request_id, {q.date('flight_date')} AS flight_date, {q.code('carrier')} AS carrier, {q.code('origin')} AS origin,
  {q.code('destination')} AS destination, {q.hhmm('scheduled_departure')} AS sched_dep_minute,
  {q.hhmm('scheduled_arrival')} AS sched_arr_minute,
  {q.duration(q.hhmm('scheduled_departure'), q.hhmm('scheduled_arrival'), q.number('scheduled_duration_minutes'))}
    AS sched_duration_minutes,
  {q.nonnegative('distance')} AS distance, {q.trimmed('flight_number')} AS flight_number
FROM upcoming_flights"""

PREPARED_REQUESTS_SQL = _PREPARED

CONFORMED_REQUESTS_SQL = """
SELECT request_id, flight_date, carrier, origin, destination, scheduled_departure, scheduled_arrival,
  scheduled_duration_minutes, CAST(NULL AS VARCHAR) AS arrival_delay_minutes, CAST(NULL AS VARCHAR) AS cancelled,
  CAST(NULL AS VARCHAR) AS diverted, distance, flight_number
FROM upcoming_flights"""

REQUEST_DURATION_SQL = f"""
SELECT request_id, {q.hhmm('scheduled_departure')} AS sched_dep_minute, {q.hhmm('scheduled_arrival')} AS sched_arr_minute,
  {q.number('scheduled_duration_minutes')} AS explicit_minutes,
  {q.duration(q.hhmm('scheduled_departure'), q.hhmm('scheduled_arrival'), q.number('scheduled_duration_minutes'))}
    AS sched_duration_minutes
FROM upcoming_flights"""

NEXT_DEPARTURES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY flight_date, sched_dep_minute, carrier NULLS LAST, origin NULLS LAST,
    destination NULLS LAST, flight_number NULLS LAST, request_id) AS INTEGER) AS seq,
  request_id, flight_date, sched_dep_minute, carrier, origin, destination, flight_number,
  lpad(CAST(sched_dep_minute // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(sched_dep_minute % 60 AS VARCHAR), 2, '0')
    AS departure_label
FROM ({_PREPARED}) AS p
WHERE flight_date IS NOT NULL AND sched_dep_minute IS NOT NULL AND carrier IS NOT NULL AND origin IS NOT NULL
  AND destination IS NOT NULL
ORDER BY seq LIMIT 50"""


def _hist(prefix: str, cond: str) -> str:
    return f"""(SELECT count(c.is_delayed) FROM c WHERE {cond} AND c.flight_date < r.flight_date) AS {prefix}flights,
  (SELECT avg(CAST(c.is_delayed AS DOUBLE)) FROM c WHERE {cond} AND c.flight_date < r.flight_date) AS {prefix}delay_rate,
  (SELECT avg(c.arrival_delay_minutes) FROM c WHERE {cond} AND c.flight_date < r.flight_date AND c.is_delayed = 1)
    AS {prefix}avg_delay"""


REQUEST_FEATURES_SQL = f"""
WITH c AS ({q.curated()}), r AS ({_PREPARED}),
 o AS (SELECT airport, observation_date, observation_timestamp, temperature_c, wind_speed_kmh, precipitation_mm, visibility_km
       FROM (SELECT *, row_number() OVER (PARTITION BY airport, observation_date, observation_timestamp
               ORDER BY temperature_c NULLS LAST, wind_speed_kmh NULLS LAST, precipitation_mm NULLS LAST,
                 visibility_km NULLS LAST) AS _rn
             FROM ({q.weather_typed()}) AS w
             WHERE airport IS NOT NULL AND observation_date IS NOT NULL AND observation_timestamp IS NOT NULL) AS x
       WHERE _rn = 1),
 h AS (SELECT r.request_id, r.origin, r.flight_date,
         CAST(r.flight_date AS TIMESTAMP) + to_minutes(r.sched_dep_minute - 120) AS cutoff_ts,
         {_hist('hist_carrier_', 'c.carrier = r.carrier')},
         {_hist('hist_route_', 'c.origin = r.origin AND c.destination = r.destination')},
         {_hist('hist_origin_', 'c.origin = r.origin')},
         {_hist('hist_dest_', 'c.destination = r.destination')}
       FROM r)
SELECT h.request_id, hist_carrier_flights, hist_carrier_delay_rate, hist_carrier_avg_delay, hist_route_flights,
  hist_route_delay_rate, hist_route_avg_delay, hist_origin_flights, hist_origin_delay_rate, hist_origin_avg_delay,
  hist_dest_flights, hist_dest_delay_rate, hist_dest_avg_delay,
  o.temperature_c AS weather_temperature_c, o.wind_speed_kmh AS weather_wind_speed_kmh,
  o.precipitation_mm AS weather_precipitation_mm, o.visibility_km AS weather_visibility_km
FROM h ASOF LEFT JOIN o ON h.origin = o.airport AND h.flight_date = o.observation_date AND h.cutoff_ts >= o.observation_timestamp"""

REQUEST_LEAD_TIME_SQL = f"""
WITH r AS (SELECT p.*, u.received_at, CAST(p.flight_date AS TIMESTAMP) + to_minutes(p.sched_dep_minute) AS dep
           FROM ({_PREPARED}) AS p JOIN upcoming_flights u USING (request_id))
SELECT carrier, count(*) AS requests,
  count(*) FILTER (WHERE flight_date IS NOT NULL AND sched_dep_minute IS NOT NULL AND carrier IS NOT NULL
                   AND origin IS NOT NULL AND destination IS NOT NULL) AS scorable,
  count(*) FILTER (WHERE received_at > dep - INTERVAL 120 MINUTE) AS after_cutoff,
  count(*) FILTER (WHERE received_at > dep) AS after_departure,
  avg(date_diff('second', received_at, dep) / 3600.0) AS avg_lead_hours
FROM r GROUP BY carrier"""
