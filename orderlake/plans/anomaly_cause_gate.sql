-- Each daily anomaly labelled with the health of that day's nine mart partitions at the report time
-- (06:00 UTC on the day after the latest partition day of the run log).
WITH params AS (
  SELECT (max(CAST(partition_key AS DATE)) + INTERVAL 1 DAY + INTERVAL 6 HOUR)::TIMESTAMP AS as_of FROM asset_runs
), done AS (
  SELECT CAST(partition_key AS DATE) AS d, count(DISTINCT asset_key) AS n
  FROM asset_runs, params
  WHERE materialized AND created_at::TIMESTAMP <= as_of
    AND asset_key IN ('orders', 'order_items', 'payment_transactions', 'refunds', 'refund_items', 'fulfillments',
                      'fulfillment_items', 'fulfillment_events', 'order_lifecycle_snapshot')
  GROUP BY 1
), health AS (
  SELECT s.metric_day,
         CASE WHEN coalesce(dn.n, 0) = 9 THEN 'HEALTHY'
              WHEN (s.metric_day + INTERVAL 1 DAY + INTERVAL 1 HOUR)::TIMESTAMP <= p.as_of THEN 'UNHEALTHY'
              ELSE 'UNKNOWN' END AS health
  FROM (SELECT DISTINCT metric_day FROM anomaly_scan_daily) s CROSS JOIN params p
  LEFT JOIN done dn ON dn.d = s.metric_day
)
SELECT a.store_region, a.metric_day, a.state, h.health,
       CASE WHEN a.state = 'NORMAL' THEN 'NO_ANOMALY' WHEN a.state = 'UNRESOLVED' THEN 'UNRESOLVED'
            WHEN h.health = 'UNHEALTHY' THEN 'DATA_PIPELINE_SUSPECTED'
            WHEN h.health = 'HEALTHY' THEN 'BUSINESS_SIGNAL_SUSPECTED' ELSE 'UNKNOWN' END AS cause
FROM anomaly_scan_daily a LEFT JOIN health h USING (metric_day)
