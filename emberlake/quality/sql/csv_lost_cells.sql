WITH judged AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM ${judged_extract}),
numbered_rows AS (SELECT * EXCLUDE (file_name, line_no, cells, quality_issues) FROM judged)
SELECT file_name, line_no, column_name, cells[position] AS cell_text, judged.incident_id,
    quality_issues = '' AS reaches_bronze
FROM ${incident_cells}
JOIN ${incident_columns} USING (column_name)
JOIN judged USING (row_no)
WHERE cell IS NULL AND cells[position] IS NOT NULL
