SELECT source_system, to_timestamp((quarter_day - earlier) * 21600) AS window_start,
    count(*) AS total_records, count(*) FILTER (row_issues <> '') AS rejected_records,
    rejected_records / total_records AS reject_rate
FROM (
    SELECT *, floor(epoch_us(ingested_at) / 21600e6) AS quarter_day, unnest(range(4)) AS earlier
    FROM ${judged_incidents}
    WHERE ingested_at IS NOT NULL
)
GROUP BY source_system, window_start
HAVING total_records >= 5 AND 8 * rejected_records > total_records
