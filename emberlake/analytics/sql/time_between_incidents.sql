WITH gaps AS (
    SELECT service, lag(moment) OVER (PARTITION BY service ORDER BY moment) AS since,
        moment - since AS gap
    FROM (SELECT service, floor(epoch_us(created_at) / 1e6)::BIGINT AS moment FROM ${silver_incidents})
    WHERE service IS NOT NULL
)
SELECT service, count(*) AS incident_count,
    sum(gap) / (60 * count(gap)) AS mean_gap_minutes,
    median(gap) / 60 AS median_gap_minutes,
    max(gap) / 60 AS max_gap_minutes,
    to_timestamp(first(since ORDER BY gap DESC NULLS LAST, since)) AS longest_gap_start
FROM gaps
GROUP BY service
