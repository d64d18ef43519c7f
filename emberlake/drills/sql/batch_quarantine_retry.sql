SELECT batch_id, * EXCLUDE (batch_id, arrived_at, batch_no)
FROM ${judged_batch_rows}
WHERE quality_issues <> ''
