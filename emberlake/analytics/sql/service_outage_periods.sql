WITH reached AS (
    SELECT *, max(resolved_at) OVER (
        PARTITION BY service, region ORDER BY created_at, incident_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM ${silver_incidents}
    WHERE service IS NOT NULL AND region IS NOT NULL AND resolved_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (reach < created_at)
        OVER (PARTITION BY service, region ORDER BY created_at) AS period_no
    FROM reached
)
SELECT service, region, min(created_at) AS period_start, max(resolved_at) AS period_end,
    count(*) AS incident_count, min(severity_priority) AS worst_priority,
    (floor(epoch_us(period_end) / 1e6) - floor(epoch_us(period_start) / 1e6)) / 60 AS outage_minutes
FROM numbered
GROUP BY service, region, period_no
