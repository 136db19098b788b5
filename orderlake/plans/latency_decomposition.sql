-- Per trace: the latest record of each event type, attributed stages and the overheads between layers.
WITH latest AS (
  SELECT trace_id, event_type, duration_ms,
         (SELECT sum(coalesce(s.duration_ms, 0.0)) FROM (SELECT unnest(stage_timings) AS s)) AS stage_sum,
         len(stage_timings) AS n_stages,
         row_number() OVER (PARTITION BY trace_id, event_type ORDER BY record_id DESC) AS rn
  FROM audit_records
), per AS (
  SELECT trace_id,
         max(duration_ms) FILTER (WHERE event_type = 'RUNTIME' AND rn = 1) AS runtime_ms,
         max(duration_ms) FILTER (WHERE event_type = 'API_SERVER' AND rn = 1) AS server_ms,
         max(duration_ms) FILTER (WHERE event_type = 'API_CLIENT' AND rn = 1) AS client_ms,
         max(CASE WHEN n_stages = 0 THEN 0.0 ELSE stage_sum END) FILTER (WHERE event_type = 'RUNTIME' AND rn = 1)
           AS stages_ms
  FROM latest
  GROUP BY trace_id
)
SELECT trace_id, runtime_ms, server_ms, client_ms, stages_ms,
       CASE WHEN runtime_ms - stages_ms IS NOT NULL THEN greatest(0.0, runtime_ms - stages_ms) END AS unattributed_ms,
       CASE WHEN server_ms - runtime_ms IS NOT NULL THEN greatest(0.0, server_ms - runtime_ms) END AS server_overhead_ms,
       CASE WHEN client_ms - server_ms IS NOT NULL THEN greatest(0.0, client_ms - server_ms) END AS network_ms,
       CASE WHEN runtime_ms <> 0 THEN least(stages_ms / runtime_ms, 1.0) END AS coverage
FROM per
