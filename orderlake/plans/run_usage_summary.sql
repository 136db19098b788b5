-- Per trace of RUNTIME records: model calls, total tokens (0 when none), distinct models in order of first
-- appearance (by occurred_at, record_id, list position) and summed retries.
WITH rt AS (
  SELECT * FROM audit_records WHERE event_type = 'RUNTIME'
), calls AS (
  SELECT trace_id, occurred_at, record_id, unnest(llm_usage) AS u, unnest(range(len(llm_usage))) AS pos FROM rt
), first_seen AS (
  SELECT trace_id, u.model AS model, occurred_at, record_id, pos,
         row_number() OVER (PARTITION BY trace_id, u.model ORDER BY occurred_at, record_id, pos) AS rn
  FROM calls WHERE u.model IS NOT NULL
), models AS (
  SELECT trace_id, list(model ORDER BY occurred_at, record_id, pos) AS models FROM first_seen WHERE rn = 1
  GROUP BY trace_id
), tokens AS (
  SELECT trace_id, sum(coalesce(u.total_tokens, 0))::BIGINT AS total_tokens FROM calls GROUP BY trace_id
), per AS (
  SELECT trace_id, sum(len(llm_usage))::BIGINT AS llm_calls, sum(retry_rounds)::BIGINT AS retries FROM rt GROUP BY trace_id
)
SELECT p.trace_id, p.llm_calls, coalesce(t.total_tokens, 0)::BIGINT AS total_tokens,
       coalesce(m.models, []::VARCHAR[]) AS models, p.retries
FROM per p LEFT JOIN tokens t USING (trace_id) LEFT JOIN models m USING (trace_id)
