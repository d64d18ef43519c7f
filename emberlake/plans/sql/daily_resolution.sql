-- The resolution times of the rows of silver.
SELECT resolution_date, service, severity,
    count(*) AS resolved_incident_count,
    count(seconds) AS duration_observation_count,
    sum(seconds) / (60 * count(seconds)) AS avg_resolution_minutes,
    median(seconds) / 60 AS median_resolution_minutes,
    max(seconds) / 60 AS max_resolution_minutes
FROM silver
WHERE has_resolution
GROUP BY ALL
