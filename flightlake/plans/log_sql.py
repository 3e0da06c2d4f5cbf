"""DuckDB reference SQL for the log reports."""

from __future__ import annotations

LATEST_MODEL_RUN_SQL = """
SELECT model_name, arg_max(id, (started_at, id)) AS id, arg_max(model_version, (started_at, id)) AS model_version,
  max(started_at) AS started_at, arg_max(threshold, (started_at, id)) AS threshold,
  arg_max(artifact_path, (started_at, id)) AS artifact_path
FROM model_runs WHERE status = 'completed' GROUP BY model_name"""

MODEL_LEADERBOARD_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY started_at DESC, id DESC) AS _rn
                 FROM model_runs WHERE status = 'completed' AND model_name <> 'duration_regressor') AS r WHERE _rn = 1),
 scored AS (SELECT model_name, model_version, started_at, test_rows, threshold,
   CASE WHEN json_valid(metrics_json) THEN TRY_CAST(json_extract(metrics_json, '$.roc_auc') AS DOUBLE) END AS roc_auc,
   CASE WHEN json_valid(metrics_json) THEN TRY_CAST(json_extract(metrics_json, '$.f1_delayed') AS DOUBLE) END AS f1_delayed
   FROM latest)
SELECT CAST(row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, model_name) AS INTEGER) AS rank, * FROM scored"""

RECENT_ETL_RUNS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY started_at DESC, id DESC) AS INTEGER) AS rank, * FROM etl_runs
ORDER BY started_at DESC, id DESC LIMIT 100"""

RECENT_PREDICTIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY predicted_at DESC, prediction_id DESC) AS INTEGER) AS rank, prediction_id,
  predicted_at, source, model_name, flight_date, carrier, origin, destination, delay_probability, predicted_delayed
FROM prediction_log ORDER BY predicted_at DESC, prediction_id DESC LIMIT 200"""

PREDICTION_SUMMARY_SQL = """
SELECT count(*) AS events, avg(predicted_delayed) AS predicted_delayed_share, min(predicted_at) AS first_predicted_at,
  max(predicted_at) AS last_predicted_at
FROM prediction_log"""

LATE_PREDICTIONS_SQL = """
WITH d AS (SELECT *, CAST(TRY_CAST(flight_date AS DATE) AS TIMESTAMP)
                      + to_minutes(CAST((scheduled_departure // 100) * 60 + scheduled_departure % 100 AS INTEGER)) AS dep
           FROM prediction_log)
SELECT model_name, source, count(*) AS predictions,
  count(*) FILTER (WHERE predicted_at > dep - INTERVAL 120 MINUTE) AS after_cutoff,
  count(*) FILTER (WHERE predicted_at > dep) AS after_departure
FROM d GROUP BY model_name, source"""

PREDICTION_SUMMARY_BY_MODEL_SQL = """
SELECT model_name, source, count(*) AS events, avg(predicted_delayed) AS predicted_delayed_share
FROM prediction_log GROUP BY model_name, source"""

MODEL_RUN_FAILURES_SQL = """
SELECT model_name, id, status, started_at, model_version, error_summary,
  count(*) FILTER (status = 'failed') OVER (PARTITION BY model_name) AS failed_runs,
  count(*) FILTER (status = 'running') OVER (PARTITION BY model_name) AS running_runs
FROM model_runs WHERE status IN ('failed', 'running')"""
