-- The records among csv_lines, with their cells and the typed incident columns.
SELECT * EXCLUDE (times, wholes, reals),
    cells[1] AS incident_id, times[2] AS created_at, times[3] AS resolved_at, cells[4] AS service,
    cells[5] AS region, cells[6] AS severity, cells[7] AS category, cells[8] AS status,
    cells[9] AS description, try_cast(wholes[10] AS INT) AS affected_users, reals[11] AS error_rate,
    reals[12] AS latency_ms, wholes[13] AS request_volume, reals[14] AS cpu_utilization,
    reals[15] AS memory_utilization, cells[16] AS root_cause, cells[17] AS resolution,
    cells[18] AS resolver_team, cells[19] AS source_system, cells[20] AS environment,
    cells[21] AS created_by, times[22] AS ingested_at
FROM (
    SELECT *,
        [try_cast(CASE
            WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:[\d.]+') THEN cell || 'Z'
            WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:[\d.]+(Z|[+-][\d:]+)') THEN cell
        END AS TIMESTAMPTZ) FOR cell IN cells] AS times,
        [try_cast(regexp_extract(cell, '^[+-]?\d+$') AS BIGINT) FOR cell IN cells] AS wholes,
        [try_cast(regexp_extract(cell, '^([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN)$') AS DOUBLE)
            FOR cell IN cells] AS reals
    FROM ${csv_cells}
    WHERE line_no <> 1 AND regexp_matches(line_text, '[^\pZ\x09-\x0D\x85]')
)
