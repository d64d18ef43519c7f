SELECT ['source_day', 'source', NULL, 'load'][grouping(source_system, ingest_date) + 1]
        AS summary_level,
    source_system, ingest_date,
    count(*) AS total_records,
    count(*) FILTER (quality_issues = '') AS valid_records,
    count(*) FILTER (quality_issues <> '') AS invalid_records,
    invalid_records / nullif(total_records, 0) AS invalid_share
FROM (SELECT *, make_timestamp(epoch_us(ingested_at))::DATE AS ingest_date FROM ${tag_quality_issues})
GROUP BY ROLLUP (source_system, ingest_date)
