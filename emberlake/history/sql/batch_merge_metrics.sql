WITH states AS (
    SELECT batch_no AS n, is_resend, batch_no = min(batch_no) OVER (PARTITION BY incident_id) AS is_new
    FROM ${incident_states}
), judged AS (SELECT batch_no AS n, quality_issues FROM ${judged_batch_rows})
SELECT batch_id, batch_no,
    (SELECT count(*) FROM judged WHERE n = batch_no) AS incoming_records,
    (SELECT count(*) FROM judged WHERE n = batch_no AND quality_issues <> '') AS quarantined_records,
    (SELECT count(*) FROM states WHERE n = batch_no AND is_new) AS inserted_records,
    (SELECT count(*) FROM states WHERE n = batch_no AND NOT is_new AND NOT is_resend)
        AS changed_records,
    (SELECT count(*) FROM states WHERE n = batch_no AND is_resend) AS unchanged_records,
    (SELECT count(*) FROM states WHERE n < batch_no AND is_new)
        - (SELECT count(*) FROM states WHERE n = batch_no AND NOT is_new) AS untouched_records,
    (SELECT count(*) FROM states WHERE n <= batch_no AND is_new) AS snapshot_records
FROM ${applied_deliveries}
