WITH silver AS ${silver_incidents}
SELECT service, backlog_date,
    count(*) FILTER (step = 1) AS opened,
    count(*) FILTER (step = -1) AS closed,
    sum(sum(step)) OVER (PARTITION BY service ORDER BY backlog_date)::BIGINT AS backlog
FROM (
    SELECT service, created_date AS backlog_date, 1 AS step FROM silver
    UNION ALL
    SELECT service, resolution_date, -1 FROM silver WHERE resolved_at IS NOT NULL
)
GROUP BY service, backlog_date
