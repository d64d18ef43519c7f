SELECT * EXCLUDE (batch_no, batch_id, arrived_at, is_resend), batch_id AS last_batch_id,
    CASE WHEN batch_no = 0 THEN 'kept'
        WHEN min(batch_no) OVER incident = 0 THEN 'replaced' ELSE 'inserted' END AS origin
FROM ${incident_states}
WINDOW incident AS (PARTITION BY incident_id)
QUALIFY batch_no = max(batch_no) OVER incident
