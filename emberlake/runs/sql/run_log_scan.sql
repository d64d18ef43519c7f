SELECT site, file_name, line_no, run IS NULL AS corrupt,
    run ->> 'run_id' AS run_id, run ->> 'pipeline_name' AS job_name, run ->> 'status' AS status,
    times[1] AS started_at, times[2] AS finished_at,
    counts[1] AS input_records, counts[2] AS output_records,
    CASE (run -> 'quality_gate_passed')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END
        AS quality_gate_passed,
    run ->> 'published_version_path' AS published_version_path,
    run ->> 'error_message' AS error_message
FROM (
    SELECT *,
        [try_cast(regexp_extract(text, '^\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)$') AS TIMESTAMPTZ)
            FOR text IN [run ->> 'started_at', run ->> 'finished_at']] AS times,
        [try_cast(regexp_extract(text, '^-?\d+$') AS BIGINT)
            FOR text IN [(run -> 'input_records')::VARCHAR, (run -> 'output_records')::VARCHAR]]
            AS counts
    FROM (
        SELECT *, if(regexp_matches(line_text, '^\s*\{'), try_cast(line_text AS JSON), NULL) AS run
        FROM run_log_lines
        WHERE regexp_matches(line_text, '[^\pZ\x09-\x0D\x85]')
    )
)
