-- The 50 newest RUNTIME audit records (ties by greatest record_id) with their position.
SELECT row_number() OVER (ORDER BY occurred_at DESC, record_id DESC)::INTEGER AS position,
       record_id, occurred_at, trace_id, tenant_id, event_type, runtime_status, duration_ms
FROM audit_records
WHERE event_type = 'RUNTIME'
ORDER BY occurred_at DESC, record_id DESC
LIMIT 50
