WITH runs AS ${distinct_runs}
SELECT gold.site, gold.run_id, gold.job_name, gold.input_records,
    silver.run_id AS silver_run_id, silver.output_records AS silver_records,
    CASE WHEN silver.run_id IS NULL THEN 'no_source'
        WHEN gold.input_records = silver.output_records THEN 'match'
        WHEN gold.input_records <> silver.output_records THEN 'mismatch'
        ELSE 'unknown' END AS verdict
FROM runs AS gold
LEFT JOIN (SELECT * FROM runs WHERE job_name = 'build_silver' AND is_success) AS silver
    ON silver.site = gold.site AND silver.finished_at <= gold.started_at
WHERE gold.job_name IN ('build_gold', 'build_resolution_performance')
QUALIFY row_number() OVER (
    PARTITION BY gold.site, gold.run_id ORDER BY silver.finished_at DESC, silver.run_id DESC
) = 1
