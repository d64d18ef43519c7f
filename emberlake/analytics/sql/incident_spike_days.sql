WITH daily AS (
    SELECT service, created_date, count(*) AS n
    FROM ${silver_incidents}
    WHERE service IS NOT NULL
    GROUP BY ALL
), judged AS (
    SELECT today.*, coalesce(sum(past.n), 0) AS total,
        28 * coalesce(sum(past.n * past.n), 0) - total * total AS spread
    FROM daily AS today
    LEFT JOIN daily AS past
        ON past.service = today.service AND today.created_date - past.created_date BETWEEN 1 AND 28
    WHERE today.created_date >= (SELECT min(created_date) + 28 FROM daily)
    GROUP BY today.service, today.created_date, today.n
)
SELECT service, created_date, n AS incident_count,
    total / 28 AS baseline_mean, sqrt(spread) / 28 AS baseline_stddev
FROM judged
WHERE n >= 3 AND 28 * n - total > 3 * sqrt(spread)
