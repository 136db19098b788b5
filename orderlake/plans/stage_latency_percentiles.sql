-- Nearest-rank p50/p95/p99, max and interpolated p95 per stage; 'total' is the RUNTIME record duration.
WITH samples AS (
  SELECT s.stage AS stage, s.duration_ms AS duration_ms
  FROM (SELECT unnest(stage_timings) AS s FROM audit_records)
  UNION ALL
  SELECT 'total', duration_ms FROM audit_records WHERE event_type = 'RUNTIME'
)
SELECT stage, count(*) AS samples,
       quantile_disc(duration_ms, 0.5) AS p50_ms,
       quantile_disc(duration_ms, 0.95) AS p95_ms,
       quantile_disc(duration_ms, 0.99) AS p99_ms,
       max(duration_ms) AS max_ms,
       quantile_cont(duration_ms, 0.95) AS p95_linear_ms
FROM samples
WHERE duration_ms IS NOT NULL AND stage IS NOT NULL
GROUP BY stage
