SELECT category, cause, count(*) AS incident_count, coalesce(sum(seconds), 0) / 60 AS total_minutes,
    row_number() OVER ranking AS cause_rank,
    sum(count(*)) OVER ranking / sum(count(*)) OVER (PARTITION BY category) AS cumulative_share
FROM ${silver_incidents}
WHERE cause IS NOT NULL
GROUP BY category, cause
WINDOW ranking AS (PARTITION BY category ORDER BY count(*) DESC, cause)
