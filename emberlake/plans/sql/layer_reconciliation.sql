SELECT trim(service, ' ') AS service,
    count(*) AS raw_records,
    count(*) FILTER (quality_issues <> '') AS quarantined_records,
    count(*) FILTER (quality_issues = '') AS silver_records,
    silver_records AS summary_incidents,
    count(*) FILTER (quality_issues = '' AND status = 'RESOLVED') AS summary_resolved,
    count(resolved_at) FILTER (quality_issues = '' AND status = 'RESOLVED') AS resolution_incidents,
    summary_resolved = resolution_incidents AS balanced
FROM ${tag_quality_issues}
GROUP BY 1
