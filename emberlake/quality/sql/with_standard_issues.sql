-- The rows of input_rows with the standard rules they break. Ids must be unique within a scope.
SELECT *, concat_ws(',',
    nullif(row_issues, ''),
    CASE WHEN count(incident_id) OVER (PARTITION BY scope, incident_id) > 1
        THEN 'incident_id_unique' END) AS quality_issues
FROM (
    SELECT *, concat_ws(',',
        CASE WHEN incident_id IS NULL THEN 'incident_id_not_null' END,
        CASE WHEN created_at IS NULL THEN 'created_at_not_null' END,
        CASE WHEN resolved_at <= created_at THEN 'resolved_at_after_created_at' END,
        CASE WHEN severity NOT IN ('SEV1', 'SEV2', 'SEV3', 'SEV4') THEN 'severity_valid' END,
        CASE WHEN category NOT IN ('availability', 'performance', 'security', 'deployment',
            'dependency', 'data', 'infrastructure') THEN 'category_valid' END,
        CASE WHEN status NOT IN ('OPEN', 'RESOLVED') THEN 'status_valid' END,
        CASE WHEN affected_users < 0 THEN 'affected_users_non_negative' END,
        CASE WHEN error_rate NOT BETWEEN 0 AND 100 OR isnan(error_rate) THEN 'error_rate_range' END,
        CASE WHEN latency_ms < 0 THEN 'latency_non_negative' END,
        CASE WHEN request_volume < 0 THEN 'request_volume_non_negative' END,
        CASE WHEN cpu_utilization NOT BETWEEN 0 AND 100 OR isnan(cpu_utilization)
            THEN 'cpu_utilization_range' END,
        CASE WHEN memory_utilization NOT BETWEEN 0 AND 100 OR isnan(memory_utilization)
            THEN 'memory_utilization_range' END) AS row_issues
    FROM input_rows
)
