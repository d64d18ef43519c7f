WITH attempts AS MATERIALIZED (
    SELECT *, outcome <> 'refused' AS is_safe,
        outcome <> 'refused' AND arrival_no = max(arrival_no) OVER (PARTITION BY batch_id) AS succeeds
    FROM ${delivery_outcomes}
), input_rows AS (
    SELECT *, delivery_id AS scope FROM batch_rows JOIN attempts USING (delivery_id)
), judged AS MATERIALIZED ${with_standard_issues},
counts AS (
    SELECT attempt.delivery_id, attempt.batch_id, attempt.succeeds,
        count(*) FILTER (scope = attempt.delivery_id) AS input_records,
        count(*) FILTER (scope = attempt.delivery_id AND quality_issues <> '') AS rejected_records,
        count(DISTINCT incident_id) FILTER (
            quality_issues = '' AND (scope = attempt.delivery_id OR judged.succeeds)) AS output_records
    FROM attempts AS attempt LEFT JOIN judged ON judged.arrival_no <= attempt.arrival_no
    WHERE attempt.is_safe
    GROUP BY ALL
)
SELECT attempts.delivery_id, attempts.batch_id, if(attempts.succeeds, 'SUCCESS', 'FAILED') AS status,
    own.input_records, own.rejected_records, own.output_records,
    published.rejected_records AS stored_rejects
FROM attempts
LEFT JOIN counts AS own ON own.delivery_id = attempts.delivery_id
LEFT JOIN counts AS published ON published.batch_id = attempts.batch_id AND published.succeeds
