-- Cost of every model call priced by provider and model name or alias; a request's cost is the sum of its calls,
-- NULL when any call cannot be priced (unknown model, input over the standard limit, cached + cache-write tokens
-- above input) or when it has no calls. Negative token counts count as 0.
WITH calls AS (
  SELECT record_id, u.provider AS provider, u.model AS model,
         greatest(coalesce(u.input_tokens, 0), 0)::DECIMAL(12, 0) AS inp,
         greatest(coalesce(u.cached_input_tokens, 0), 0)::DECIMAL(12, 0) AS cached,
         greatest(coalesce(u.cache_write_tokens, 0), 0)::DECIMAL(12, 0) AS cwrite,
         greatest(coalesce(u.output_tokens, 0), 0)::DECIMAL(12, 0) AS outp
  FROM (SELECT record_id, unnest(llm_usage) AS u FROM audit_records)
), names AS (
  SELECT DISTINCT provider, name, input_usd_per_mtok, cached_input_usd_per_mtok, output_usd_per_mtok,
         cache_write_multiplier, max_standard_input_tokens
  FROM (SELECT *, model AS name FROM model_prices
        UNION ALL
        SELECT *, unnest(aliases) AS name FROM model_prices)
), priced AS (
  SELECT c.record_id,
         CASE WHEN n.name IS NOT NULL AND c.inp <= n.max_standard_input_tokens AND c.cached + c.cwrite <= c.inp
              THEN ((c.inp - c.cached - c.cwrite) * n.input_usd_per_mtok + c.cached * n.cached_input_usd_per_mtok
                    + c.cwrite * n.input_usd_per_mtok * n.cache_write_multiplier + c.outp * n.output_usd_per_mtok)
                   / 1000000 END AS cost
  FROM calls c LEFT JOIN names n ON n.provider = c.provider AND n.name = c.model
)
SELECT r.record_id, count(p.record_id)::INTEGER AS calls, count(p.cost)::INTEGER AS known_calls,
       CASE WHEN count(p.record_id) > 0 AND count(p.cost) = count(p.record_id)
            THEN sum(p.cost)::DECIMAL(38, 10) END AS cost_usd,
       count(p.record_id) > 0 AND count(p.cost) = count(p.record_id) AS cost_known
FROM audit_records r LEFT JOIN priced p ON p.record_id = r.record_id
GROUP BY r.record_id
