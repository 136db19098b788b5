-- First matching rule of the recovery table for each mart partition of the 7 days before the report day
-- (infrastructure healthy, at most 1 automatic replay). Report time as in overdue_partitions.
WITH params AS (
  SELECT (max(CAST(partition_key AS DATE)) + INTERVAL 1 DAY + INTERVAL 6 HOUR)::TIMESTAMP AS as_of FROM asset_runs
), assets AS (
  SELECT unnest(['orders', 'order_items', 'payment_transactions', 'refunds', 'refund_items', 'fulfillments',
                 'fulfillment_items', 'fulfillment_events', 'order_lifecycle_snapshot']) AS asset_key
), days AS (
  SELECT CAST(CAST(as_of AS DATE) - CAST(k AS INTEGER) AS DATE) AS partition_day FROM params, range(1, 8) t(k)
), runs AS (
  SELECT r.*, CAST(partition_key AS DATE) AS partition_day FROM asset_runs r, params WHERE created_at::TIMESTAMP <= as_of
), latest_failure AS (
  SELECT asset_key, partition_day, failure_class_tag FROM (
    SELECT *, row_number() OVER (PARTITION BY asset_key, partition_day ORDER BY created_at DESC, run_id DESC) AS rn
    FROM runs WHERE status = 'FAILURE') f WHERE rn = 1
), facts AS (
  SELECT asset_key, partition_day, count(*) AS n_runs,
         count(*) FILTER (WHERE status IN ('QUEUED', 'STARTED')) AS active_runs,
         count(*) FILTER (WHERE status = 'FAILURE') AS failed_runs,
         count(*) FILTER (WHERE status = 'SUCCESS') AS successful_runs,
         bool_or(materialized) AS materialized, max(replay_attempt) AS replays
  FROM runs GROUP BY asset_key, partition_day
), grid AS (
  SELECT a.asset_key, d.partition_day, f.n_runs, coalesce(f.active_runs, 0) AS active_runs,
         coalesce(f.failed_runs, 0) AS failed_runs, coalesce(f.successful_runs, 0) AS successful_runs,
         coalesce(f.materialized, false) AS materialized, coalesce(f.replays, 0) AS replays, l.failure_class_tag AS cls,
         (d.partition_day + INTERVAL 1 DAY + INTERVAL 1 HOUR)::TIMESTAMP <= p.as_of AS overdue
  FROM assets a CROSS JOIN days d CROSS JOIN params p
  LEFT JOIN facts f ON f.asset_key = a.asset_key AND f.partition_day = d.partition_day
  LEFT JOIN latest_failure l ON l.asset_key = a.asset_key AND l.partition_day = d.partition_day
)
SELECT asset_key, partition_day,
       CASE WHEN materialized THEN 'NO_ACTION'
            WHEN NOT overdue THEN 'WAIT'
            WHEN active_runs > 0 THEN 'WAIT'
            WHEN replays >= 1 THEN 'ALERT_MANUAL'
            WHEN successful_runs > 0 THEN 'ALERT_MANUAL'
            WHEN failed_runs = 0 AND n_runs IS NULL THEN 'AUTO_REPLAY'
            WHEN failed_runs = 0 THEN 'ALERT_MANUAL'
            WHEN cls IN ('TRANSIENT_RUNTIME', 'INFRASTRUCTURE_UNAVAILABLE') THEN 'AUTO_REPLAY'
            ELSE 'ALERT_MANUAL' END AS action,
       CASE WHEN materialized THEN 1
            WHEN NOT overdue THEN 2
            WHEN active_runs > 0 THEN 3
            WHEN replays >= 1 THEN 5
            WHEN successful_runs > 0 THEN 6
            WHEN failed_runs = 0 AND n_runs IS NULL THEN 7
            WHEN failed_runs = 0 THEN 8
            WHEN cls = 'TRANSIENT_RUNTIME' THEN 9
            WHEN cls = 'INFRASTRUCTURE_UNAVAILABLE' THEN 10
            WHEN cls = 'DETERMINISTIC_CODE' THEN 11
            WHEN cls = 'DATA_CONTRACT' THEN 12
            ELSE 13 END::INTEGER AS rule
FROM grid
