-- The last usable record of each run, numbered in run_no within its site and job.
SELECT *, status IS NOT DISTINCT FROM 'SUCCESS' AS is_success,
    row_number() OVER (PARTITION BY site, job_name ORDER BY started_at, run_id) AS run_no
FROM (
    SELECT * FROM ${run_log_scan}
    WHERE run_id IS NOT NULL AND job_name IS NOT NULL AND started_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site, run_id ORDER BY file_name DESC, line_no DESC) = 1
)
