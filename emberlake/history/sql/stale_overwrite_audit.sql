SELECT incident_id, batch_id,
    lag(batch_id) OVER timeline AS replaced_batch_id,
    ingested_at AS incoming_ingested_at,
    lag(ingested_at) OVER timeline AS replaced_ingested_at,
    coalesce(lag(status) OVER timeline = 'RESOLVED' AND status = 'OPEN', false) AS undoes_resolution,
    lead(batch_no) OVER timeline IS NULL AS still_current
FROM ${incident_states}
WINDOW timeline AS (PARTITION BY incident_id ORDER BY batch_no)
QUALIFY incoming_ingested_at < replaced_ingested_at
