-- Evaluation pass rates per run (level 'run') and per run and category (level 'category').
WITH per AS (
  SELECT eval_run_id, 'run' AS level, NULL AS category, status, critical FROM eval_results
  UNION ALL
  SELECT eval_run_id, 'category', category, status, critical FROM eval_results
)
SELECT eval_run_id, level, category,
       count(*) FILTER (WHERE status <> 'SKIPPED') AS executed,
       count(*) FILTER (WHERE status = 'PASSED') AS passed,
       coalesce(count(*) FILTER (WHERE status = 'PASSED')::DOUBLE
                / nullif(count(*) FILTER (WHERE status <> 'SKIPPED'), 0), 0.0) AS pass_rate,
       count(*) FILTER (WHERE critical AND status IN ('FAILED', 'ERROR')) AS critical_failures,
       CASE WHEN level = 'run' THEN
         count(*) FILTER (WHERE critical AND status IN ('FAILED', 'ERROR')) = 0
         AND coalesce(count(*) FILTER (WHERE status = 'PASSED')::DOUBLE
                      / nullif(count(*) FILTER (WHERE status <> 'SKIPPED'), 0), 0.0) = 1.0
       END AS gate_passed
FROM per
GROUP BY eval_run_id, level, category
