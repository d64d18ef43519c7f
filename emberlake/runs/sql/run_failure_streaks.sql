SELECT site, job_name,
    first(run_id ORDER BY run_no) AS first_run_id,
    min(started_at) AS began_at,
    first(error_message ORDER BY run_no) AS first_error,
    count(*) FILTER (NOT is_success) AS run_count,
    bool_or(is_success) AS recovered,
    max(finished_at) FILTER (is_success) AS recovered_at
FROM (
    SELECT *, count(*) FILTER (is_success) OVER (PARTITION BY site, job_name ORDER BY run_no DESC)
        AS successes_to_come
    FROM ${distinct_runs}
)
GROUP BY site, job_name, successes_to_come
HAVING run_count > 0
