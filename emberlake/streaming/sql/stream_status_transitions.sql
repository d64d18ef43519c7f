WITH steps AS (
    SELECT *, lag(status) OVER timeline AS old_status, lag(severity) OVER timeline AS old_severity,
        lag(batch_id) OVER timeline AS previous_batch_id
    FROM ${valid_batch_rows}
    WINDOW timeline AS (PARTITION BY incident_id ORDER BY batch_no)
)
SELECT incident_id, batch_id, if(status = 'OPEN', 'reopened', 'resolved') AS transition,
    old_status AS old_value, status AS new_value, previous_batch_id
FROM steps
WHERE status <> old_status
UNION ALL
SELECT incident_id, batch_id, if(severity < old_severity, 'escalated', 'downgraded'),
    old_severity, severity, previous_batch_id
FROM steps
WHERE severity <> old_severity
