-- Run facts per asset and daily partition, with the latest failed run (ties by greatest run_id).
WITH latest_failure AS (
  SELECT asset_key, partition_key, run_id, failure_class_tag
  FROM (
    SELECT *, row_number() OVER (PARTITION BY asset_key, partition_key ORDER BY created_at DESC, run_id DESC) AS rn
    FROM asset_runs WHERE status = 'FAILURE'
  ) f
  WHERE rn = 1
)
SELECT r.asset_key, r.partition_key,
       count(*) FILTER (WHERE status IN ('QUEUED', 'STARTED')) AS active_runs,
       count(*) FILTER (WHERE status = 'FAILURE') AS failed_runs,
       count(*) FILTER (WHERE status = 'SUCCESS') AS successful_runs,
       bool_or(materialized) AS materialized,
       max(replay_attempt) AS replay_attempts,
       any_value(l.run_id) AS latest_failed_run_id,
       any_value(l.failure_class_tag) AS latest_failure_class
FROM asset_runs r
LEFT JOIN latest_failure l USING (asset_key, partition_key)
GROUP BY r.asset_key, r.partition_key
