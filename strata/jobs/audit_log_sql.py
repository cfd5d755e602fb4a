"""Reference SQL (DuckDB dialect) stating what the audit-log jobs return."""

from __future__ import annotations

DISTINCT_AUDIT = "(SELECT DISTINCT * FROM run_audit)"

REJECT_RATE_PER_RUN = f"""SELECT run_id, CAST(count(*) AS BIGINT) AS steps,
  CAST(sum(records_read) AS BIGINT) AS records_read, CAST(sum(records_bad) AS BIGINT) AS records_bad,
  CASE WHEN sum(records_read) > 0 THEN sum(records_bad) / sum(records_read) END AS reject_rate
FROM {DISTINCT_AUDIT} WHERE layer = 'bronze' AND status <> 'CRITICAL_ERROR' GROUP BY run_id"""

LATEST_STATUS = f"""SELECT dataset_name, layer, run_id, status, start_time FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset_name, layer
                               ORDER BY start_time DESC, run_id DESC, status DESC) AS rn
  FROM {DISTINCT_AUDIT} WHERE dataset_name IS NOT NULL AND start_time IS NOT NULL) WHERE rn = 1"""

FAILURE_CAUSES = f"""SELECT status, error_message, CAST(count(*) AS BIGINT) AS steps,
  CAST(count(DISTINCT run_id) AS BIGINT) AS runs, list_sort(list_distinct(list(layer))) AS layers
FROM {DISTINCT_AUDIT} WHERE status IN ('FAILED', 'CRITICAL_ERROR') GROUP BY status, error_message"""

COUNT_LAW_VIOLATIONS = f"""WITH r AS (SELECT * FROM {DISTINCT_AUDIT} WHERE status <> 'CRITICAL_ERROR'),
n AS (SELECT *, records_read IS NULL OR records_good IS NULL OR records_bad IS NULL AS any_null FROM r)
SELECT DISTINCT run_id, dataset_name, layer, problem FROM (
  SELECT run_id, dataset_name, layer, 'null_counts' AS problem FROM n WHERE any_null
  UNION ALL SELECT run_id, dataset_name, layer, 'sum_mismatch' FROM n
    WHERE NOT any_null AND layer = 'bronze' AND records_good + records_bad <> records_read
  UNION ALL SELECT run_id, dataset_name, layer, 'silver_bad' FROM n
    WHERE NOT any_null AND layer = 'silver' AND records_bad <> 0
  UNION ALL SELECT run_id, dataset_name, layer, 'status_mismatch' FROM n
    WHERE NOT any_null AND status <> CASE WHEN records_good = 0 THEN 'FAILED'
                                          WHEN records_bad > 0 THEN 'PARTIAL' ELSE 'SUCCESS' END)"""

DURATION_PROFILE = f"""SELECT dataset_name, layer, CAST(count(*) AS BIGINT) AS steps, avg(duration_sec) AS mean_sec,
  quantile_cont(duration_sec, 0.5) AS p50_sec, quantile_cont(duration_sec, 0.95) AS p95_sec,
  max(duration_sec) AS max_sec
FROM {DISTINCT_AUDIT} WHERE dataset_name IS NOT NULL AND duration_sec IS NOT NULL GROUP BY dataset_name, layer"""

RUN_SUMMARY = f"""SELECT run_id, CAST(count(*) AS BIGINT) AS steps,
  CAST(count(*) FILTER (WHERE status = 'CRITICAL_ERROR') AS BIGINT) AS critical,
  CAST(count(*) FILTER (WHERE status = 'FAILED') AS BIGINT) AS failed,
  CAST(count(*) FILTER (WHERE status = 'PARTIAL') AS BIGINT) AS partial,
  CAST(count(*) FILTER (WHERE status = 'SUCCESS') AS BIGINT) AS succeeded,
  CASE min(CASE status WHEN 'CRITICAL_ERROR' THEN 1 WHEN 'FAILED' THEN 2 WHEN 'PARTIAL' THEN 3
                       WHEN 'SUCCESS' THEN 4 END)
       WHEN 1 THEN 'CRITICAL_ERROR' WHEN 2 THEN 'FAILED' WHEN 3 THEN 'PARTIAL' WHEN 4 THEN 'SUCCESS' END AS worst_status,
  min(environment) AS environment, min(start_time) AS started, max(end_time) AS ended,
  CAST(sum(CASE WHEN layer = 'bronze' THEN records_read END) AS BIGINT) AS records_read
FROM {DISTINCT_AUDIT} GROUP BY run_id"""

REJECT_TREND = f"""SELECT dataset_name, CAST(timezone('UTC', start_time) AS DATE) AS day, CAST(count(*) AS BIGINT) AS steps,
  CAST(sum(records_read) AS BIGINT) AS records_read, CAST(sum(records_bad) AS BIGINT) AS records_bad,
  CASE WHEN sum(records_read) > 0 THEN sum(records_bad) / sum(records_read) END AS reject_rate
FROM {DISTINCT_AUDIT} WHERE layer = 'bronze' AND status <> 'CRITICAL_ERROR' AND dataset_name IS NOT NULL
  AND start_time IS NOT NULL GROUP BY 1, 2"""
