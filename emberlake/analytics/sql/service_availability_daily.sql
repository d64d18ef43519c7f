WITH periods AS (
    SELECT service, region, floor(epoch_us(period_start) / 1e6) AS down_from,
        floor(epoch_us(period_end) / 1e6) AS down_until
    FROM ${service_outage_periods}
), days AS (
    SELECT *, unnest(generate_series(
        floor(down_from / 86400)::BIGINT, floor(down_until / 86400)::BIGINT)) AS day_no
    FROM periods
)
SELECT service, region, DATE '1970-01-01' + day_no::INT AS outage_date, count(*) AS outage_count,
    sum(down) / 60 AS outage_minutes, 1 - sum(down) / 86400 AS availability
FROM (
    SELECT *, least(down_until, (day_no + 1) * 86400) - greatest(down_from, day_no * 86400) AS down
    FROM days
)
WHERE down > 0
GROUP BY ALL
