WITH counts AS (
    SELECT delivery_id, count(*) AS records, count(*) FILTER (is_valid) AS valid,
        count(*) FILTER (is_valid AND sighting = 1) AS inserted
    FROM (
        SELECT delivery_id, quality_issues = '' AS is_valid,
            row_number() OVER (PARTITION BY incident_id, quality_issues ORDER BY batch_no) AS sighting
        FROM ${judged_batch_records}
    )
    GROUP BY ALL
)
SELECT delivery_id, batch_id, outcome AS status,
    if(outcome = 'processed', coalesce(valid, 0), NULL) AS valid_records,
    if(outcome = 'processed', coalesce(records - valid, 0), NULL) AS quarantined_records,
    if(outcome = 'processed', sum(coalesce(inserted, 0)) OVER (ORDER BY arrival_no), NULL)::BIGINT
        AS published_records
FROM ${delivery_outcomes} LEFT JOIN counts USING (delivery_id)
