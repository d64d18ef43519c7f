SELECT site, job_name, run_id, status, started_at, error_message,
    arg_max_null(finished_at, run_no) FILTER (is_success) OVER job AS last_success_at,
    arg_max_null(published_version_path, run_no) FILTER (is_success) OVER job
        AS published_version_path,
    run_no - max(if(is_success, run_no, 0)) OVER job AS runs_since_success
FROM ${distinct_runs}
WINDOW job AS (PARTITION BY site, job_name)
QUALIFY run_no = max(run_no) OVER job
