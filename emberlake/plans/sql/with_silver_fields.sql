-- The rows of bronze, trimmed and with the five derived fields.
SELECT * REPLACE (trim(service, ' ') AS service, trim(region, ' ') AS region),
    (floor(epoch_us(resolved_at) / 1e6) - floor(epoch_us(created_at) / 1e6)) / 60
        AS incident_duration_minutes,
    CASE severity WHEN 'SEV1' THEN 1 WHEN 'SEV2' THEN 2 WHEN 'SEV3' THEN 3 WHEN 'SEV4' THEN 4 END
        AS severity_priority,
    status = 'RESOLVED' AS is_resolved,
    make_timestamp(epoch_us(created_at))::DATE AS created_date,
    (status = 'RESOLVED' AND resolved_at IS NOT NULL) OR (status = 'OPEN' AND resolved_at IS NULL)
        AS resolution_status_consistent
FROM bronze
