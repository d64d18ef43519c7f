-- The rows of bronze with the Silver fields and the further terms that reports use.
SELECT *,
    round(incident_duration_minutes * 60)::BIGINT AS seconds,
    make_timestamp(epoch_us(resolved_at))::DATE AS resolution_date,
    coalesce(is_resolved AND resolved_at IS NOT NULL, false) AS has_resolution,
    severity IS NULL OR resolution_status_consistent IS NOT TRUE AS blocks_silver,
    nullif(regexp_replace(lower(trim(root_cause, ' ')), ' +', ' ', 'g'), '') AS cause
FROM ${with_silver_fields}
