SELECT DISTINCT service, resolution_date,
    count(*) OVER (PARTITION BY service, resolution_date) AS resolved_today,
    count(*) OVER this_week AS resolved_7d,
    sum(seconds) OVER this_week / (60 * resolved_7d) AS avg_minutes_7d,
    count(*) OVER prior_week AS resolved_prior_7d,
    sum(seconds) OVER prior_week / (60 * resolved_prior_7d) AS avg_minutes_prior_7d
FROM ${silver_incidents}
WHERE has_resolution
WINDOW this_week AS (PARTITION BY service ORDER BY resolution_date
        RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW),
    prior_week AS (PARTITION BY service ORDER BY resolution_date
        RANGE BETWEEN INTERVAL 13 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING)
