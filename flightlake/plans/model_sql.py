"""DuckDB reference SQL for the feature table, training set and preprocessing."""

from __future__ import annotations

from flightlake.plans import sql_fragments as q
from flightlake.plans.flight_sql import HISTORY_FEATURES_SQL
from flightlake.plans.weather_sql import WEATHER_ASOF_SQL
from flightlake.schema import CATEGORICAL_FEATURES, HISTORY_COLUMNS, NUMERIC_FEATURES, WEATHER_FEATURES

_SAME_FLIGHT = " AND ".join(f"c.{k} IS NOT DISTINCT FROM {{o}}.{k}" for k in
                            ["flight_date", "carrier", "origin", "destination", "sched_dep_minute", "flight_number"])

FEATURE_TABLE_SQL = f"""
SELECT {', '.join('c.' + x.strip() for x in q.CURATED_COLUMNS_SQL.split(','))},
  {', '.join('h.' + x for x in HISTORY_COLUMNS)}, {', '.join('w.' + x for x in WEATHER_FEATURES)}
FROM ({q.curated()}) AS c
JOIN ({HISTORY_FEATURES_SQL}) AS h ON {_SAME_FLIGHT.format(o='h')}
JOIN ({WEATHER_ASOF_SQL}) AS w ON {_SAME_FLIGHT.format(o='w')}"""

ELIGIBLE_SQL = f"""
SELECT {q.IDENTITY_SQL}, is_delayed, arrival_delay_minutes FROM ({q.curated()}) AS c
WHERE cancelled = 0 AND diverted = 0 AND is_delayed IS NOT NULL"""

_SPLIT_ROWS = f"""
WITH e AS ({ELIGIBLE_SQL}), d AS (SELECT DISTINCT flight_date FROM e),
 k AS (SELECT greatest(1, CAST(round_even(count(*) * 0.15, 0) AS INTEGER)) AS nv,
              greatest(1, CAST(round_even(count(*) * 0.15, 0) AS INTEGER)) AS nt FROM d),
 r AS (SELECT flight_date, row_number() OVER (ORDER BY flight_date DESC) AS rk FROM d)
SELECT e.*, CASE WHEN rk <= nt THEN 'test' WHEN rk <= nt + nv THEN 'validation' ELSE 'train' END AS split
FROM e JOIN r USING (flight_date) CROSS JOIN k"""

SPLIT_SQL = f"SELECT {q.IDENTITY_SQL}, split FROM ({_SPLIT_ROWS}) AS s"

SPLIT_SUMMARY_SQL = f"""
SELECT split, min(flight_date) AS first_date, max(flight_date) AS last_date, count(DISTINCT flight_date) AS dates,
  count(*) AS rows
FROM ({_SPLIT_ROWS}) AS s GROUP BY split"""


def _inputs(source: str) -> str:
    return f"""
SELECT carrier, origin, destination, origin || '-' || destination AS route,
  CAST(sched_dep_minute // 60 AS DOUBLE) AS dep_hour, CAST(month(flight_date) AS DOUBLE) AS month,
  CAST(isodow(flight_date) AS DOUBLE) AS day_of_week,
  CASE WHEN isodow(flight_date) >= 6 THEN 1.0 ELSE 0.0 END AS is_weekend,
  distance, sched_duration_minutes, hist_carrier_delay_rate, hist_carrier_avg_delay, hist_route_delay_rate,
  hist_route_avg_delay, hist_origin_delay_rate, hist_dest_delay_rate, CAST(hist_route_flights AS DOUBLE) AS hist_route_flights,
  weather_temperature_c, weather_wind_speed_kmh, weather_precipitation_mm, weather_visibility_km
FROM ({source}) AS f"""


MODEL_INPUTS_SQL = _inputs(FEATURE_TABLE_SQL)

_TRAIN_FEATURES = f"""
SELECT f.* FROM ({FEATURE_TABLE_SQL}) AS f JOIN ({SPLIT_SQL}) AS s
  ON {_SAME_FLIGHT.replace('c.', 'f.').format(o='s')}
WHERE s.split = 'train'"""

_TRAIN_INPUTS = _inputs(_TRAIN_FEATURES)

_CATEGORICAL_VALUES = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {c} AS value FROM t" for c in CATEGORICAL_FEATURES
)
_NUMERIC_VALUES = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {i} AS ord, {c} AS value FROM t" for i, c in enumerate(NUMERIC_FEATURES)
)

CATEGORICAL_FILL_SQL = f"""
WITH t AS ({_TRAIN_INPUTS}), v AS ({_CATEGORICAL_VALUES}),
 c AS (SELECT feature, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT feature, fill_value FROM (
  SELECT feature, value AS fill_value, row_number() OVER (PARTITION BY feature ORDER BY n DESC, value) AS rk FROM c) AS r
WHERE rk = 1"""

NUMERIC_FILL_SQL = f"""
WITH t AS ({_TRAIN_INPUTS}), v AS ({_NUMERIC_VALUES})
SELECT feature, median(value) AS fill_value FROM v WHERE value IS NOT NULL GROUP BY feature"""

_FILLS = f"""
 modes AS ({CATEGORICAL_FILL_SQL.replace('WITH t AS', 'WITH t0 AS', 1).replace('FROM t', 'FROM t0')}),
 medians AS ({NUMERIC_FILL_SQL.replace('WITH t AS', 'WITH t1 AS', 1).replace('FROM t', 'FROM t1')})"""

_FILLED_CATEGORIES = f"""
 cats AS (SELECT v.feature, coalesce(v.value, m.fill_value) AS category FROM ({_CATEGORICAL_VALUES}) AS v
          JOIN modes m USING (feature)),
 vocab AS (SELECT feature, category, count(*) AS n FROM cats WHERE category IS NOT NULL GROUP BY 1, 2)"""

ONE_HOT_SQL = f"""
WITH t AS ({_TRAIN_INPUTS}), {_FILLS}, {_FILLED_CATEGORIES}
SELECT feature, category, CAST(row_number() OVER (PARTITION BY feature ORDER BY category) - 1 AS INTEGER) AS position
FROM vocab"""

_LAYOUT = f"""
 feature_order AS (SELECT * FROM (VALUES {', '.join(f"('{c}', {i})" for i, c in enumerate(CATEGORICAL_FEATURES))}) AS x(feature, ford)),
 indicators AS (SELECT v.feature, v.category, v.n, row_number() OVER (ORDER BY o.ford, v.category) - 1 AS position
                FROM vocab v JOIN feature_order o USING (feature)),
 numeric_order AS (SELECT * FROM (VALUES {', '.join(f"('{c}', {i})" for i, c in enumerate(NUMERIC_FEATURES))}) AS x(feature, nord)),
 numerics AS (SELECT m.feature, m.fill_value, (SELECT count(*) FROM indicators) + row_number() OVER (ORDER BY o.nord) - 1 AS position
              FROM medians m JOIN numeric_order o USING (feature))"""

PREPROCESSING_LAYOUT_SQL = f"""
WITH t AS ({_TRAIN_INPUTS}), {_FILLS}, {_FILLED_CATEGORIES}, {_LAYOUT}
SELECT CAST(position AS INTEGER) AS position, feature, category, 'indicator' AS kind, CAST(NULL AS DOUBLE) AS numeric_fill
FROM indicators
UNION ALL
SELECT CAST(position AS INTEGER), feature, NULL, 'numeric', fill_value FROM numerics"""

SCALES_SQL = f"""
WITH t AS ({_TRAIN_INPUTS}), {_FILLS}, {_FILLED_CATEGORIES}, {_LAYOUT},
 n AS (SELECT count(*) AS rows FROM t),
 ind AS (SELECT feature || '=' || category AS column_name,
           sqrt((n / rows) * (1 - n / rows)) AS sd FROM indicators CROSS JOIN n),
 num AS (SELECT v.feature AS column_name, stddev_pop(coalesce(v.value, m.fill_value)) AS sd
         FROM ({_NUMERIC_VALUES}) AS v JOIN medians m USING (feature) GROUP BY v.feature)
SELECT column_name, CASE WHEN sd > 0 THEN sd ELSE 1.0 END AS scale FROM (SELECT * FROM ind UNION ALL SELECT * FROM num) AS s"""
