SELECT * EXCLUDE (delivery_id, batch_no, quality_issues)
FROM ${judged_batch_records}
WHERE quality_issues = ''
QUALIFY batch_no = max(batch_no) OVER (PARTITION BY incident_id)
