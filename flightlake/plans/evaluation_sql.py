"""DuckDB reference SQL for the evaluation of logged predictions."""

from __future__ import annotations

from flightlake.plans import sql_fragments as q

PAIRS_SQL = f"""
SELECT p.prediction_id, c.flight_number, p.model_name, p.model_version, p.source, p.predicted_at, c.flight_date,
  p.delay_probability, p.predicted_delayed, p.expected_delay_minutes, c.is_delayed, c.arrival_delay_minutes
FROM prediction_log p JOIN ({q.curated()}) AS c
  ON c.flight_date = TRY_CAST(p.flight_date AS DATE) AND c.carrier = p.carrier AND c.origin = p.origin
  AND c.destination = p.destination
  AND c.sched_dep_minute = (p.scheduled_departure // 100) * 60 + p.scheduled_departure % 100
WHERE c.is_delayed IS NOT NULL"""

CONFUSION_SQL = f"""
WITH pairs AS ({PAIRS_SQL}),
 th AS (SELECT model_name, model_version, arg_max(threshold, (started_at, id)) AS t FROM model_runs
        WHERE status = 'completed' GROUP BY 1, 2),
 x AS (SELECT pairs.*, coalesce(th.t, 0.5) AS thr FROM pairs LEFT JOIN th USING (model_name, model_version)),
 m AS (SELECT model_name, model_version, count(*) AS n, any_value(thr) AS threshold,
         count(*) FILTER (WHERE delay_probability < thr AND is_delayed = 0) AS tn,
         count(*) FILTER (WHERE delay_probability >= thr AND is_delayed = 0) AS fp,
         count(*) FILTER (WHERE delay_probability < thr AND is_delayed = 1) AS fn,
         count(*) FILTER (WHERE delay_probability >= thr AND is_delayed = 1) AS tp
       FROM x GROUP BY 1, 2)
SELECT *, coalesce((tp + tn) / nullif(n, 0), 0.0) AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision_delayed,
  coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall_delayed, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0.0) AS f1_delayed,
  coalesce((tp + fn) / nullif(n, 0), 0.0) AS delayed_rate
FROM m"""

ROC_AUC_SQL = f"""
WITH pairs AS ({PAIRS_SQL}),
 pos AS (SELECT model_name, model_version, delay_probability AS s FROM pairs WHERE is_delayed = 1),
 neg AS (SELECT model_name, model_version, delay_probability AS s FROM pairs WHERE is_delayed = 0),
 counts AS (SELECT model_name, model_version, count(*) FILTER (WHERE is_delayed = 1) AS positives,
              count(*) FILTER (WHERE is_delayed = 0) AS negatives FROM pairs GROUP BY 1, 2),
 wins AS (SELECT pos.model_name, pos.model_version,
            sum(CASE WHEN pos.s > neg.s THEN 1.0 WHEN pos.s = neg.s THEN 0.5 ELSE 0.0 END) AS w
          FROM pos JOIN neg USING (model_name, model_version) GROUP BY 1, 2)
SELECT c.model_name, c.model_version, c.positives, c.negatives,
  CASE WHEN c.positives > 0 AND c.negatives > 0 THEN w.w / (c.positives * c.negatives) END AS roc_auc
FROM counts c LEFT JOIN wins w USING (model_name, model_version)"""

BEST_THRESHOLD_SQL = f"""
WITH pairs AS ({PAIRS_SQL}),
 tot AS (SELECT model_name, model_version, count(*) AS n, count(*) FILTER (WHERE is_delayed = 1) AS pos_total,
           count(*) FILTER (WHERE is_delayed = 0) AS neg_total FROM pairs GROUP BY 1, 2),
 cand AS (SELECT DISTINCT model_name, model_version, delay_probability AS t FROM pairs),
 f AS (SELECT c.model_name, c.model_version, c.t,
         2.0 * count(*) FILTER (WHERE p.delay_probability >= c.t AND p.is_delayed = 1)
         / (2.0 * count(*) FILTER (WHERE p.delay_probability >= c.t AND p.is_delayed = 1)
            + count(*) FILTER (WHERE p.delay_probability >= c.t AND p.is_delayed = 0)
            + count(*) FILTER (WHERE p.delay_probability < c.t AND p.is_delayed = 1)) AS f1
       FROM cand c JOIN pairs p USING (model_name, model_version) GROUP BY 1, 2, 3),
 best AS (SELECT model_name, model_version, arg_min(t, (-f1, t)) AS t, max(f1) AS f1 FROM f GROUP BY 1, 2)
SELECT tot.model_name, tot.model_version, tot.n,
  CASE WHEN pos_total > 0 AND neg_total > 0 THEN least(greatest(best.t, 0.01), 0.99) ELSE 0.5 END AS threshold,
  CASE WHEN pos_total > 0 AND neg_total > 0 THEN best.f1 END AS best_f1
FROM tot LEFT JOIN best USING (model_name, model_version)"""

REGRESSION_ERRORS_SQL = f"""
WITH pairs AS ({PAIRS_SQL}),
 x AS (SELECT *, CASE WHEN is_delayed = 1 AND source IN ('feed', 'batch') AND expected_delay_minutes IS NOT NULL
                 THEN expected_delay_minutes - arrival_delay_minutes END AS e FROM pairs)
SELECT model_name, model_version, count(e) AS n, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse FROM x GROUP BY 1, 2"""

LOGGED_DECISIONS_SQL = f"""
WITH pairs AS ({PAIRS_SQL}),
 auc AS (SELECT a.model_name, a.model_version, a.source,
           sum(CASE WHEN a.delay_probability > b.delay_probability THEN 1.0
                    WHEN a.delay_probability = b.delay_probability THEN 0.5 ELSE 0 END)
           / (count(DISTINCT a.prediction_id || '/' || coalesce(a.flight_number, '~'))
              * count(DISTINCT b.prediction_id || '/' || coalesce(b.flight_number, '~'))) AS roc_auc
         FROM pairs a JOIN pairs b ON a.model_name = b.model_name AND a.model_version = b.model_version
           AND a.source = b.source AND a.is_delayed = 1 AND b.is_delayed = 0
         GROUP BY 1, 2, 3)
SELECT model_name, model_version, source, count(*) AS n,
  avg(CASE WHEN predicted_delayed = is_delayed THEN 1.0 ELSE 0.0 END) AS logged_accuracy,
  avg(delay_probability) AS mean_probability, avg(CAST(is_delayed AS DOUBLE)) AS delayed_rate, any_value(auc.roc_auc) AS roc_auc
FROM pairs LEFT JOIN auc USING (model_name, model_version, source) GROUP BY 1, 2, 3"""

CALIBRATION_SQL = f"""
SELECT model_name, CAST(least(floor(delay_probability * 10), 9) AS INTEGER) AS bucket, count(*) AS n,
  avg(delay_probability) AS mean_probability, avg(CAST(is_delayed AS DOUBLE)) AS observed_rate
FROM ({PAIRS_SQL}) AS p GROUP BY 1, 2"""

DRIFT_BY_MONTH_SQL = f"""
SELECT model_name, CAST(year(flight_date) AS INTEGER) AS year, CAST(month(flight_date) AS INTEGER) AS month, count(*) AS n,
  avg(delay_probability) AS mean_probability, avg(CAST(is_delayed AS DOUBLE)) AS observed_rate,
  avg(delay_probability) - avg(CAST(is_delayed AS DOUBLE)) AS gap
FROM ({PAIRS_SQL}) AS p GROUP BY 1, 2, 3"""
