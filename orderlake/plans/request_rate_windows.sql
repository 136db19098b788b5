-- Requests of the same subject and of the same tenant in the 60 seconds up to each API_SERVER record.
SELECT record_id, subject, tenant_id, occurred_at, subject_count, tenant_count,
       subject_count > 30 AS subject_over, tenant_count > 120 AS tenant_over
FROM (
  SELECT record_id, subject, tenant_id, occurred_at,
         count(*) OVER (PARTITION BY subject ORDER BY occurred_at
                        RANGE BETWEEN INTERVAL 60 SECONDS PRECEDING AND CURRENT ROW) AS subject_count,
         count(*) OVER (PARTITION BY tenant_id ORDER BY occurred_at
                        RANGE BETWEEN INTERVAL 60 SECONDS PRECEDING AND CURRENT ROW) AS tenant_count
  FROM audit_records
  WHERE event_type = 'API_SERVER'
) t
