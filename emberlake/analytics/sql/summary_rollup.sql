SELECT CASE grouping(created_month, service, region)
        WHEN 0 THEN 'region' WHEN 1 THEN 'service' WHEN 3 THEN 'month' ELSE 'all' END AS rollup_level,
    created_month, service, region,
    count(*) AS incident_count,
    count(*) FILTER (status = 'RESOLVED') AS resolved_count,
    count(*) FILTER (status = 'OPEN') AS open_count,
    sum(seconds) / (60 * count(seconds)) AS avg_duration_minutes
FROM (SELECT *, date_trunc('month', created_date)::DATE AS created_month FROM ${silver_incidents})
GROUP BY ROLLUP (created_month, service, region)
