-- Every cell of numbered_rows as text, beside the row_no and incident_id of its row.
SELECT row_no, row_key AS incident_id, column_name, cell
FROM (
    SELECT row_no, incident_id AS row_key, COLUMNS(* EXCLUDE (row_no))::VARCHAR FROM numbered_rows
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no, row_key))))
