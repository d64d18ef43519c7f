WITH loaded AS ${bronze_full_load},
bronze AS (SELECT * FROM loaded WHERE destination = 'bronze'),
silver AS ${with_report_fields},
sizes AS (
    SELECT (SELECT count(*) FROM loaded) AS parsed,
        count(*) AS accepted,
        count(*) FILTER (blocks_silver) = 0 AS sound,
        count(*) FILTER (has_resolution) AS resolved,
        (SELECT count(*) FROM ${daily_summary}) AS summary_rows,
        (SELECT count(*) FROM ${daily_resolution}) AS resolution_rows
    FROM silver
), tasks(task, runs, succeeds, input_records, published_records, incidents_covered) AS (
    SELECT 'bronze', true, true, parsed, accepted, accepted FROM sizes
    UNION ALL
    SELECT 'silver', true, sound, accepted, accepted, accepted FROM sizes
    UNION ALL
    SELECT 'gold_summary', sound, sound AND accepted > 0, accepted, summary_rows, accepted FROM sizes
    UNION ALL
    SELECT 'gold_resolution', sound, sound AND resolved > 0, accepted, resolution_rows, resolved
    FROM sizes
)
SELECT task,
    CASE WHEN succeeds THEN 'SUCCESS' WHEN runs THEN 'FAILED' ELSE 'SKIPPED' END AS status,
    if(runs, input_records, NULL) AS input_records,
    if(succeeds, published_records, NULL) AS published_records,
    if(succeeds, incidents_covered, NULL) AS incidents_covered
FROM tasks
