SELECT source_system, make_timestamp(epoch_us(ingested_at))::DATE AS ingest_date,
    count(*) AS record_count,
    count(*) FILTER (delay < 0) AS early_count,
    count(*) FILTER (delay > 1800) AS late_count,
    median(delay) FILTER (delay >= 0) AS median_lag_seconds,
    (max(delay) FILTER (delay >= 0))::BIGINT AS max_lag_seconds
FROM (
    SELECT *, floor(epoch_us(ingested_at) / 1e6)
        - floor(epoch_us(coalesce(resolved_at, created_at)) / 1e6) AS delay
    FROM ${valid_incidents}
    WHERE ingested_at IS NOT NULL
)
GROUP BY ALL
