-- The summary of the rows of silver.
SELECT created_date, service, region, severity,
    count(*) AS incident_count,
    count(*) FILTER (status = 'RESOLVED') AS resolved_count,
    count(*) FILTER (status = 'OPEN') AS open_count,
    sum(seconds) / (60 * count(seconds)) AS avg_duration_minutes
FROM silver
GROUP BY ALL
