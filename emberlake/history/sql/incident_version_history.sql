SELECT * EXCLUDE (batch_no, batch_id, arrived_at, is_resend),
    (row_number() OVER timeline)::INT AS version_no, batch_id, arrived_at AS valid_from,
    lead(arrived_at) OVER timeline AS valid_to,
    lead(batch_no) OVER timeline IS NULL AS is_current
FROM ${incident_states}
WHERE NOT is_resend
WINDOW timeline AS (PARTITION BY incident_id ORDER BY batch_no)
