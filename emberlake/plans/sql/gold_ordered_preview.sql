SELECT gold_table,
    row_number() OVER (
        PARTITION BY gold_table
        ORDER BY grain_date, service NULLS FIRST, region NULLS FIRST, severity NULLS FIRST
    )::INT AS row_no,
    * EXCLUDE (gold_table)
FROM (
    SELECT 'summary' AS gold_table, created_date AS grain_date, service, region, severity,
        incident_count AS incidents, avg_duration_minutes AS avg_minutes
    FROM ${gold_incident_summary}
    UNION ALL
    SELECT 'resolution', resolution_date, service, NULL, severity,
        resolved_incident_count, avg_resolution_minutes
    FROM ${gold_resolution_performance}
)
QUALIFY row_no <= 10
