SELECT grouping(service) = 1 AS all_services, service, severity,
    count(*) AS resolved_incident_count,
    quantile_cont(seconds, 0.5) / 60 AS p50_minutes,
    quantile_cont(seconds, 0.9) / 60 AS p90_minutes,
    quantile_cont(seconds, 0.99) / 60 AS p99_minutes,
    max(seconds) / 60 AS max_minutes
FROM ${silver_incidents}
WHERE has_resolution
GROUP BY GROUPING SETS ((service, severity), (severity))
