SELECT * EXCLUDE (batch_id, arrived_at, batch_no)
FROM ${valid_batch_rows}
QUALIFY batch_no = max(batch_no) OVER (PARTITION BY incident_id)
