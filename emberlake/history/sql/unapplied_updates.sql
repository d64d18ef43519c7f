WITH last_sent AS (
    SELECT incident_id, batch_id, quality_issues
    FROM ${judged_batch_rows}
    WHERE incident_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY incident_id ORDER BY batch_no DESC, quality_issues DESC
    ) = 1
)
SELECT last_sent.*, origin IS NOT NULL AS in_bronze,
    last_batch_id AS stored_batch_id, status AS stored_status
FROM last_sent LEFT JOIN ${snapshot_upsert} USING (incident_id)
WHERE quality_issues <> ''
