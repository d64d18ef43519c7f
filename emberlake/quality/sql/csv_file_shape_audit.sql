WITH csv_lines AS (SELECT * FROM extract_csv_lines),
lines AS (
    SELECT *, line_no <> 1 AND regexp_matches(line_text, '[^\pZ\x09-\x0D\x85]') AS is_record,
        max(line_text) FILTER (line_no = 1) OVER (PARTITION BY file_name) AS header,
        (SELECT list(column_name ORDER BY position) FROM ${incident_columns}) AS names
    FROM ${csv_cells}
)
SELECT file_name,
    bool_or(line_no = 1 AND cells IS NOT DISTINCT FROM names) AS header_matches,
    (22 - max(if(line_no = 1, len([i FOR i IN range(1, 23) IF cells[i] = names[i]]), 0)))::INT
        AS misplaced_columns,
    count(*) FILTER (is_record) AS record_count,
    count(*) FILTER (is_record AND len(cells) < 22) AS short_records,
    count(*) FILTER (is_record AND len(cells) > 22) AS long_records,
    count(*) FILTER (line_no <> 1 AND NOT is_record) AS blank_lines,
    count(*) FILTER (is_record AND line_text = header) AS repeated_headers
FROM lines
GROUP BY file_name
