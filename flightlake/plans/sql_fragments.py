"""DuckDB SQL fragments for the reference queries that test the Spark jobs.

They restate the parsing rules in plain SQL so each reference query is an
independent formulation of the same result (row windows where the Spark plan
aggregates, an ASOF join where it buckets, and so on).
"""

from __future__ import annotations

NUMBER_RE = r"[+-]?([0-9]+|[0-9]*\.[0-9]+)"


def strip(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def number(x: str) -> str:
    t = strip(x)
    return f"(CASE WHEN regexp_full_match({t}, '{NUMBER_RE}') THEN TRY_CAST({t} AS DOUBLE) END)"


def code(x: str) -> str:
    return f"nullif(upper({strip(x)}), '')"


def trimmed(x: str) -> str:
    return f"nullif({strip(x)}, '')"


def hhmm(x: str) -> str:
    t = rf"regexp_replace(regexp_replace({strip(x)}, '\.0*$', ''), ':', '', 'g')"
    p = f"lpad({t}, 4, '0')"
    h = f"TRY_CAST(substr({p}, 1, 2) AS INTEGER)"
    m = f"TRY_CAST(substr({p}, 3, 2) AS INTEGER)"
    return (
        f"(CASE WHEN NOT regexp_full_match({t}, '[0-9]{{1,4}}') THEN NULL "
        f"WHEN {p} = '2400' THEN 0 WHEN {h} <= 23 AND {m} <= 59 THEN {h} * 60 + {m} END)"
    )


def date(x: str) -> str:
    t = strip(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({t}, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}') THEN CAST(try_strptime({t}, '%Y/%m/%d') AS DATE) "
        f"WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN CAST(try_strptime({t}, '%m/%d/%Y') AS DATE) END)"
    )


def outcome(x: str) -> str:
    t = strip(x)
    return (
        f"(CASE WHEN {x} IS NULL OR lower({t}) IN ('', 'nan', 'none', 'null') THEN 'missing' "
        f"WHEN regexp_full_match({t}, '{NUMBER_RE}') THEN 'number' ELSE 'invalid' END)"
    )


def flag(x: str) -> str:
    n = number(x)
    return f"(CASE WHEN {n} IS NOT NULL AND {n} <> 0 THEN 1 ELSE 0 END)"


def nonnegative(x: str) -> str:
    n = number(x)
    return f"(CASE WHEN {n} >= 0 THEN {n} END)"


def duration(dep: str, arr: str, explicit: str) -> str:
    return (
        f"CAST(CASE WHEN {explicit} > 0 THEN {explicit} WHEN {dep} IS NOT NULL AND {arr} IS NOT NULL THEN "
        f"CASE WHEN {arr} - {dep} <= 0 THEN {arr} - {dep} + 1440 ELSE {arr} - {dep} END END AS DOUBLE)"
    )


def typed_lines(table: str = "flight_records", training: bool = False) -> str:
    """SELECT of every line with typed values and its reason."""
    inner = f"""
        SELECT load_id, loaded_at,
          {date('flightdate')} AS flight_date,
          {code('op_unique_carrier')} AS carrier,
          {code('origin')} AS origin,
          {code('dest')} AS destination,
          {hhmm('crs_dep_time')} AS sched_dep_minute,
          {hhmm('crs_arr_time')} AS sched_arr_minute,
          {number('crselapsedtime')} AS _explicit,
          {outcome('arr_delay')} AS _outcome,
          {number('arr_delay')} AS _delay,
          {flag('cancelled')} AS cancelled,
          {flag('diverted')} AS diverted,
          {nonnegative('distance')} AS distance,
          {trimmed('op_carrier_fl_num')} AS flight_number
        FROM {table}"""
    target = (
        " WHEN cancelled = 0 AND diverted = 0 AND _outcome = 'missing' "
        "THEN 'missing arrival_delay_minutes (required for training)'"
        if training
        else ""
    )
    return f"""
      SELECT load_id, loaded_at, flight_date, carrier, origin, destination, sched_dep_minute, sched_arr_minute,
        {duration('sched_dep_minute', 'sched_arr_minute', '_explicit')} AS sched_duration_minutes,
        CASE WHEN _outcome = 'number' THEN _delay END AS arrival_delay_minutes,
        CAST(cancelled AS INTEGER) AS cancelled, CAST(diverted AS INTEGER) AS diverted, distance, flight_number,
        CASE WHEN flight_date IS NULL THEN 'invalid or missing flight_date'
             WHEN carrier IS NULL THEN 'missing carrier'
             WHEN origin IS NULL THEN 'missing origin'
             WHEN destination IS NULL THEN 'missing destination'
             WHEN sched_dep_minute IS NULL THEN 'invalid or missing scheduled_departure'
             WHEN _outcome = 'invalid' THEN 'invalid arrival_delay_minutes (not numeric)'{target}
        END AS quarantine_reason
      FROM ({inner}) AS typed"""


def curated(training: bool = False, latest: bool = False) -> str:
    """SELECT of the deduplicated, labelled flights (window formulation)."""
    t = "loaded_at DESC" if latest else "loaded_at"
    return f"""
      SELECT flight_date, carrier, origin, destination, sched_dep_minute, sched_arr_minute, sched_duration_minutes,
        arrival_delay_minutes, cancelled, diverted, distance, flight_number,
        CAST(CASE WHEN cancelled = 0 AND diverted = 0 AND arrival_delay_minutes IS NOT NULL
             THEN CASE WHEN arrival_delay_minutes >= 15 THEN 1 ELSE 0 END END AS INTEGER) AS is_delayed,
        CAST(year(flight_date) AS INTEGER) AS year, CAST(month(flight_date) AS INTEGER) AS month,
        load_id, loaded_at
      FROM (
        SELECT *, row_number() OVER (
          PARTITION BY flight_date, carrier, origin, destination, sched_dep_minute, flight_number
          ORDER BY {t}, sched_arr_minute NULLS LAST, sched_duration_minutes NULLS LAST,
            arrival_delay_minutes NULLS LAST, cancelled, diverted, distance NULLS LAST, load_id) AS _rn
        FROM ({typed_lines(training=training)}) AS l
        WHERE quarantine_reason IS NULL) AS ranked
      WHERE _rn = 1"""


CURATED_COLUMNS_SQL = (
    "flight_date, carrier, origin, destination, sched_dep_minute, sched_arr_minute, sched_duration_minutes, "
    "arrival_delay_minutes, cancelled, diverted, distance, flight_number, is_delayed, year, month"
)
IDENTITY_SQL = "flight_date, carrier, origin, destination, sched_dep_minute, flight_number"


def weather_typed(table: str = "weather_reports") -> str:
    """SELECT of every weather report with typed values (none dropped)."""
    ts_re = "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[ T][0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?"
    t = strip("observation_timestamp")
    norm = f"replace({t}, 'T', ' ')"
    ts = (
        f"(CASE WHEN regexp_full_match({t}, '{ts_re}') THEN COALESCE("
        f"try_strptime({norm}, '%Y-%m-%d %H:%M:%S'), try_strptime({norm}, '%Y-%m-%d %H:%M')) END)"
    )
    od = strip("observation_date")
    obs_date = (
        f"(CASE WHEN regexp_full_match({od}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN CAST(try_strptime({od}, '%Y-%m-%d') AS DATE) END)"
    )
    return f"""
      SELECT report_id, {code('airport')} AS airport, {obs_date} AS observation_date,
        CAST({ts} AS TIMESTAMP) AS observation_timestamp,
        {number('temperature_c')} AS temperature_c, {number('wind_speed_kmh')} AS wind_speed_kmh,
        {number('precipitation_mm')} AS precipitation_mm, {number('visibility_km')} AS visibility_km,
        provider, received_at
      FROM {table}"""
