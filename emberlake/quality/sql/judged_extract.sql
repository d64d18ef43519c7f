-- The records of the CSV extract with their place, cells and standard issues.
WITH csv_lines AS (SELECT * FROM extract_csv_lines),
input_rows AS (SELECT *, 0 AS scope FROM ${csv_records})
SELECT * EXCLUDE (line_text, scope, row_issues) FROM ${with_standard_issues}
