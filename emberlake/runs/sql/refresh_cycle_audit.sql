WITH last_runs AS (
    SELECT *, to_timestamp(floor(epoch(started_at) / 3600) * 3600) AS cycle_hour,
        CASE status WHEN 'SUCCESS' THEN 'succeeded' WHEN 'FAILED' THEN 'failed' ELSE 'unfinished' END
            AS state
    FROM ${distinct_runs}
    WHERE job_name IN ('build_silver', 'build_gold', 'build_resolution_performance')
    QUALIFY run_no = max(run_no) OVER (PARTITION BY site, job_name, cycle_hour)
), cycles AS (
    SELECT site, cycle_hour,
        coalesce(max(state) FILTER (job_name = 'build_silver'), 'missing') AS silver_state,
        if(silver_state IN ('failed', 'unfinished'), 'skipped', 'missing') AS absent,
        coalesce(max(state) FILTER (job_name = 'build_gold'), absent) AS summary_state,
        coalesce(max(state) FILTER (job_name = 'build_resolution_performance'), absent)
            AS resolution_state,
        count(*) FILTER (is_success) = 3 AS complete,
        if(count(finished_at) FILTER (is_success) = 3,
            (epoch_us(max(finished_at)) - epoch_us(min(started_at))) / 1e6, NULL) AS cycle_seconds
    FROM last_runs
    GROUP BY site, cycle_hour
)
SELECT * EXCLUDE (absent),
    coalesce((epoch(cycle_hour) - epoch(lag(cycle_hour) OVER (PARTITION BY site ORDER BY cycle_hour)))
        / 3600 - 1, 0)::BIGINT AS missed_hours_before
FROM cycles
