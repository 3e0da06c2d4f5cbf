"""DuckDB reference SQL for the flight jobs (tables registered as views)."""

from __future__ import annotations

from flightlake.plans import sql_fragments as q

_LINE_COLS = (
    "load_id, loaded_at, flight_date, carrier, origin, destination, sched_dep_minute, sched_arr_minute, "
    "sched_duration_minutes, arrival_delay_minutes, cancelled, diverted, distance, flight_number, quarantine_reason"
)

VALIDATED_LINES_SQL = f"SELECT {_LINE_COLS} FROM ({q.typed_lines()}) AS l"
VALIDATED_TRAINING_LINES_SQL = f"SELECT {_LINE_COLS} FROM ({q.typed_lines(training=True)}) AS l"

CURATED_FLIGHTS_SQL = f"SELECT {q.CURATED_COLUMNS_SQL} FROM ({q.curated()}) AS c"
CURATED_TRAINING_FLIGHTS_SQL = f"SELECT {q.CURATED_COLUMNS_SQL} FROM ({q.curated(training=True)}) AS c"

QUARANTINE_BY_REASON_SQL = f"""
SELECT quarantine_reason, count(*) AS rows
FROM ({q.typed_lines(training=True)}) AS l
WHERE quarantine_reason IS NOT NULL GROUP BY quarantine_reason"""

INGEST_BALANCE_SQL = f"""
WITH l AS ({q.typed_lines(training=True)}), c AS ({q.curated(training=True)})
SELECT (SELECT count(*) FROM l) AS rows_read,
  (SELECT count(*) FROM c) AS rows_accepted,
  (SELECT count(*) FROM l WHERE quarantine_reason IS NULL) - (SELECT count(*) FROM c) AS rows_duplicate,
  (SELECT count(*) FROM l WHERE quarantine_reason IS NOT NULL) AS rows_quarantined,
  (SELECT count(*) FROM c WHERE cancelled = 1) AS rows_cancelled,
  (SELECT count(*) FROM c WHERE diverted = 1) AS rows_diverted,
  (SELECT count(*) FROM c WHERE is_delayed IS NULL) AS rows_missing_target"""

INGEST_BALANCE_BY_LOAD_SQL = f"""
WITH l AS ({q.typed_lines()}), c AS ({q.curated()}),
  per_load AS (SELECT load_id, count(*) AS lines, count(*) FILTER (WHERE quarantine_reason IS NOT NULL) AS quarantined
               FROM l GROUP BY load_id),
  won AS (SELECT load_id, count(*) AS accepted FROM c GROUP BY load_id),
  meta AS (SELECT load_id, min(source_file) AS source_file, min(loaded_at) AS loaded_at FROM flight_records GROUP BY load_id)
SELECT p.load_id, m.source_file, m.loaded_at, p.lines, CAST(coalesce(w.accepted, 0) AS BIGINT) AS accepted,
  CAST(p.lines - coalesce(w.accepted, 0) - p.quarantined AS BIGINT) AS duplicate, p.quarantined
FROM per_load p JOIN meta m USING (load_id) LEFT JOIN won w USING (load_id)"""

CODE_VALUES_SQL = f"""
SELECT column_name, raw_value, {q.code('raw_value')} AS code FROM (
  SELECT DISTINCT 'op_unique_carrier' AS column_name, op_unique_carrier AS raw_value FROM flight_records
  UNION SELECT DISTINCT 'origin', origin FROM flight_records
  UNION SELECT DISTINCT 'dest', dest FROM flight_records) AS v"""

MEASURE_VALUES_SQL = f"""
SELECT column_name, raw_value,
  CASE column_name WHEN 'arr_delay' THEN CASE WHEN {q.outcome('raw_value')} = 'number' THEN {q.number('raw_value')} END
    WHEN 'crselapsedtime' THEN {q.number('raw_value')}
    WHEN 'distance' THEN {q.nonnegative('raw_value')}
    ELSE CAST({q.flag('raw_value')} AS DOUBLE) END AS value,
  CASE WHEN column_name = 'arr_delay' THEN {q.outcome('raw_value')} END AS outcome
FROM (
  SELECT DISTINCT 'arr_delay' AS column_name, arr_delay AS raw_value FROM flight_records
  UNION SELECT DISTINCT 'crselapsedtime', crselapsedtime FROM flight_records
  UNION SELECT DISTINCT 'distance', distance FROM flight_records
  UNION SELECT DISTINCT 'cancelled', cancelled FROM flight_records
  UNION SELECT DISTINCT 'diverted', diverted FROM flight_records) AS v"""

TIME_VALUES_SQL = f"""
SELECT raw_value, {q.hhmm('raw_value')} AS minutes FROM (
  SELECT crs_dep_time AS raw_value FROM flight_records UNION SELECT crs_arr_time FROM flight_records) AS v"""

DATE_VALUES_SQL = f"""
SELECT raw_value, {q.date('raw_value')} AS flight_date FROM (SELECT DISTINCT flightdate AS raw_value FROM flight_records) AS v"""

DELAY_LABELS_SQL = f"""
SELECT {q.IDENTITY_SQL}, arrival_delay_minutes, cancelled, diverted, is_delayed FROM ({q.curated()}) AS c"""

CALENDAR_SQL = f"""
SELECT {q.IDENTITY_SQL}, origin || '-' || destination AS route,
  CAST(sched_dep_minute // 60 AS DOUBLE) AS dep_hour, CAST(month(flight_date) AS DOUBLE) AS month,
  CAST(isodow(flight_date) AS DOUBLE) AS day_of_week,
  CASE WHEN isodow(flight_date) >= 6 THEN 1.0 ELSE 0.0 END AS is_weekend
FROM ({q.curated()}) AS c"""

CUTOFF_SQL = f"""
SELECT {q.IDENTITY_SQL}, CAST(flight_date AS TIMESTAMP) + to_minutes(sched_dep_minute - 120) AS cutoff_ts
FROM ({q.curated()}) AS c"""

SCHEDULE_FORMAT_SQL = f"""
SELECT {q.IDENTITY_SQL},
  CAST((sched_dep_minute // 60) * 100 + sched_dep_minute % 60 AS INTEGER) AS dep_hhmm,
  CAST((sched_arr_minute // 60) * 100 + sched_arr_minute % 60 AS INTEGER) AS arr_hhmm,
  coalesce(lpad(CAST(sched_dep_minute // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(sched_dep_minute % 60 AS VARCHAR), 2, '0'), '?') AS dep_label,
  coalesce(lpad(CAST(sched_arr_minute // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(sched_arr_minute % 60 AS VARCHAR), 2, '0'), '?') AS arr_label
FROM ({q.curated()}) AS c"""


def _history(groups: dict[str, str]) -> str:
    """Flights with totals of strictly earlier dates, as sums per day and a join; ``groups`` has key columns by prefix."""
    tables, joins, columns = [f"c AS ({q.curated()})"], [], []
    for prefix, keys in groups.items():
        same = " AND ".join(f"late.{k} = early.{k}" for k in keys.split(", "))
        tables.append(
            f"{prefix}days AS (SELECT {keys}, flight_date, count(is_delayed) AS labelled, sum(is_delayed) AS delayed, "
            f"sum(arrival_delay_minutes) FILTER (WHERE is_delayed = 1) AS minutes, "
            f"count(arrival_delay_minutes) FILTER (WHERE is_delayed = 1) AS timed FROM c GROUP BY {keys}, flight_date)"
        )
        tables.append(
            f"{prefix}past AS (SELECT {', '.join('late.' + k for k in keys.split(', '))}, late.flight_date, "
            f"CAST(coalesce(sum(early.labelled), 0) AS BIGINT) AS {prefix}flights, "
            f"sum(early.delayed) / nullif(sum(early.labelled), 0) AS {prefix}delay_rate, "
            f"sum(early.minutes) / nullif(sum(early.timed), 0) AS {prefix}avg_delay "
            f"FROM {prefix}days AS late LEFT JOIN {prefix}days AS early ON {same} AND early.flight_date < late.flight_date GROUP BY ALL)"
        )
        joins.append(f"JOIN {prefix}past USING ({keys}, flight_date)")
        columns += [f"{prefix}flights", f"{prefix}delay_rate", f"{prefix}avg_delay"]
    return f"WITH {', '.join(tables)} SELECT {q.IDENTITY_SQL}, {', '.join(columns)} FROM c {' '.join(joins)}"


HISTORY_FEATURES_SQL = _history({"hist_carrier_": "carrier", "hist_route_": "origin, destination", "hist_origin_": "origin", "hist_dest_": "destination"})

ROUTE_HISTORY_SQL = _history({"hist_route_": "origin, destination"})

DAILY_OUTCOMES_SQL = f"""
WITH c AS ({q.curated()}),
 k AS (SELECT 'carrier' AS key_type, carrier AS key, * FROM c
       UNION ALL SELECT 'route', origin || '-' || destination, * FROM c
       UNION ALL SELECT 'origin', origin, * FROM c
       UNION ALL SELECT 'destination', destination, * FROM c)
SELECT key_type, key, flight_date, count(*) AS flights, count(is_delayed) AS labelled,
  count(*) FILTER (WHERE is_delayed = 1) AS delayed,
  coalesce(sum(arrival_delay_minutes) FILTER (WHERE is_delayed = 1), 0.0) AS delayed_minutes_sum,
  count(arrival_delay_minutes) FILTER (WHERE is_delayed = 1) AS delayed_minutes_count
FROM k GROUP BY key_type, key, flight_date"""

DATASET_OVERVIEW_SQL = f"""
SELECT count(*) AS rows, min(flight_date) AS first_date, max(flight_date) AS last_date,
  coalesce(avg(is_delayed), 0.0) AS delayed_rate, count(*) FILTER (WHERE cancelled = 1) AS cancelled,
  count(*) FILTER (WHERE diverted = 1) AS diverted,
  count(*) FILTER (WHERE cancelled = 0 AND diverted = 0 AND is_delayed IS NOT NULL) AS eligible
FROM ({q.curated()}) AS c"""

CARRIER_MONTHLY_SQL = f"""
SELECT carrier, year, month, count(*) AS flights, count(*) FILTER (WHERE cancelled = 1) AS cancelled,
  count(*) FILTER (WHERE diverted = 1) AS diverted, count(is_delayed) AS labelled,
  count(*) FILTER (WHERE is_delayed = 1) AS delayed,
  CASE WHEN count(is_delayed) > 0 THEN count(*) FILTER (WHERE is_delayed = 1) / count(is_delayed) END AS delayed_rate,
  avg(arrival_delay_minutes) FILTER (WHERE cancelled = 0 AND diverted = 0) AS avg_arrival_delay
FROM ({q.curated()}) AS c GROUP BY carrier, year, month"""

HOURLY_PROFILE_SQL = f"""
SELECT carrier, CAST(sched_dep_minute // 60 AS INTEGER) AS dep_hour, count(*) AS flights, count(is_delayed) AS labelled,
  count(*) FILTER (WHERE is_delayed = 1) AS delayed,
  CASE WHEN count(is_delayed) > 0 THEN count(*) FILTER (WHERE is_delayed = 1) / count(is_delayed) END AS delayed_rate
FROM ({q.curated()}) AS c GROUP BY 1, 2"""

TOP_DELAYED_ROUTES_SQL = f"""
SELECT year, month, CAST(rank AS INTEGER) AS rank, route, delayed, labelled, delayed / labelled AS delayed_rate FROM (
  SELECT year, month, origin || '-' || destination AS route, count(*) FILTER (WHERE is_delayed = 1) AS delayed,
    count(is_delayed) AS labelled,
    row_number() OVER (PARTITION BY year, month ORDER BY count(*) FILTER (WHERE is_delayed = 1) DESC, origin || '-' || destination) AS rank
  FROM ({q.curated()}) AS c GROUP BY year, month, origin, destination
  HAVING count(*) FILTER (WHERE is_delayed = 1) > 0) AS r
WHERE rank <= 10"""

LOAD_LATENESS_SQL = f"""
SELECT load_id, min(loaded_at) AS loaded_at, count(*) AS lines, count(*) FILTER (WHERE d IS NULL) AS unparsed_dates,
  min(d) AS first_flight_date, max(d) AS last_flight_date,
  CAST(max(date_diff('day', d, CAST(loaded_at AS DATE))) AS INTEGER) AS max_lag_days
FROM (SELECT load_id, loaded_at, {q.date('flightdate')} AS d FROM flight_records) AS t GROUP BY load_id"""

IDENTITY_DUPLICATES_SQL = f"""
SELECT {q.IDENTITY_SQL}, count(*) AS lines, count(DISTINCT load_id) AS loads,
  count(DISTINCT arrival_delay_minutes) AS distinct_delays, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM ({q.typed_lines()}) AS l WHERE quarantine_reason IS NULL
GROUP BY {q.IDENTITY_SQL} HAVING count(*) > 1"""

FLIGHT_CORRECTIONS_SQL = f"""
WITH l AS (SELECT * FROM ({q.typed_lines()}) AS t WHERE quarantine_reason IS NULL)
SELECT {q.IDENTITY_SQL},
  count(DISTINCT (arrival_delay_minutes, cancelled, diverted)) AS versions,
  arg_min(load_id, (loaded_at, load_id)) AS first_load_id,
  arg_max(load_id, (loaded_at, load_id)) AS last_load_id,
  min(arrival_delay_minutes) AS min_delay, max(arrival_delay_minutes) AS max_delay
FROM l GROUP BY {q.IDENTITY_SQL}
HAVING count(DISTINCT (arrival_delay_minutes, cancelled, diverted)) > 1"""

EXPORT_FLIGHTS_SQL = f"""
SELECT strftime(flight_date, '%Y-%m-%d') AS flight_date, carrier, origin, destination,
  CAST((sched_dep_minute // 60) * 100 + sched_dep_minute % 60 AS INTEGER) AS scheduled_departure,
  CAST((sched_arr_minute // 60) * 100 + sched_arr_minute % 60 AS INTEGER) AS scheduled_arrival,
  sched_duration_minutes AS scheduled_duration_minutes, arrival_delay_minutes, cancelled, diverted, distance, flight_number
FROM ({q.curated()}) AS c"""

RUNNING_TOTALS_SQL = f"""
SELECT key_type, key, flight_date,
  CAST(sum(labelled) OVER w AS BIGINT) AS labelled, CAST(sum(delayed) OVER w AS BIGINT) AS delayed,
  sum(delayed_minutes_sum) OVER w AS delayed_minutes_sum
FROM ({DAILY_OUTCOMES_SQL}) AS d
WINDOW w AS (PARTITION BY key_type, key ORDER BY flight_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

LATEST_DELIVERY_FLIGHTS_SQL = f"""
SELECT {q.CURATED_COLUMNS_SQL}, load_id, loaded_at FROM ({q.curated(latest=True)}) AS c"""
