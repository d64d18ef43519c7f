WITH bronze AS ${valid_batch_rows}
SELECT batch_id, incident_id, severity, status, resolved_at,
    severity IS NULL OR status IS NULL AS fails_derived_fields,
    resolution_status_consistent IS NOT TRUE AS fails_lifecycle,
    lead(batch_id) OVER timeline AS replaced_by,
    lead(blocks_silver) OVER timeline IS FALSE AS mended
FROM ${with_report_fields}
WINDOW timeline AS (PARTITION BY incident_id ORDER BY batch_no)
QUALIFY blocks_silver
