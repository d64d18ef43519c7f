WITH runs AS (
    SELECT *, make_timestamp(epoch_us(started_at))::DATE AS run_date,
        if(status = 'FAILED', string_split(error_message, ':')[1], NULL) AS error_type
    FROM ${distinct_runs}
)
SELECT run_date, job_name, count(*) AS run_count,
    count(*) FILTER (is_success) AS succeeded,
    count(*) FILTER (status = 'FAILED') AS failed,
    run_count - succeeded - failed AS unfinished,
    count(*) FILTER (status = 'FAILED' AND quality_gate_passed) AS failed_after_gate,
    count(DISTINCT site) FILTER (status = 'FAILED') AS failing_sites,
    avg(epoch_us(finished_at) - epoch_us(started_at)) FILTER (is_success) / 1e6 AS avg_success_seconds,
    first(error_type ORDER BY alike DESC, error_type) AS top_error_type
FROM (SELECT *, count(error_type) OVER (PARTITION BY run_date, job_name, error_type) AS alike FROM runs)
GROUP BY run_date, job_name
