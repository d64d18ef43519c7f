WITH bronze AS (SELECT * FROM ${judged_incidents} WHERE row_issues = '' AND service IS NOT NULL),
paused AS (
    SELECT *, epoch_us(created_at)
        - lag(epoch_us(created_at)) OVER (PARTITION BY service ORDER BY created_at) AS pause
    FROM ${with_silver_fields}
), numbered AS (
    SELECT *, count(*) FILTER (pause > 15 * 60000000)
        OVER (PARTITION BY service ORDER BY created_at) AS session_no
    FROM paused
)
SELECT service, min(created_at) AS first_created_at, max(created_at) AS last_created_at,
    count(DISTINCT incident_id) AS incident_count, min(severity_priority) AS worst_priority
FROM numbered
GROUP BY service, session_no
HAVING incident_count >= 3
