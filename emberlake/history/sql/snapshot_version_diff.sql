WITH numbered_rows AS (
    SELECT 1 AS row_no, * FROM ${valid_incidents}
    UNION ALL
    SELECT 2, * EXCLUDE (last_batch_id, origin) FROM ${snapshot_upsert}
), compared AS (
    SELECT incident_id, column_name, min(row_no) = 2 AS is_new,
        max(cell) FILTER (row_no = 1) AS old_cell, max(cell) FILTER (row_no = 2) AS new_cell
    FROM ${incident_cells}
    GROUP BY incident_id, column_name
)
SELECT incident_id, if(is_new, 'inserted', 'updated') AS change_type,
    string_agg(column_name, ',' ORDER BY position)
        FILTER (NOT is_new AND old_cell IS DISTINCT FROM new_cell) AS changed_columns,
    max(old_cell) FILTER (column_name = 'status') AS old_status,
    max(new_cell) FILTER (column_name = 'status') AS new_status
FROM compared JOIN ${incident_columns} USING (column_name)
GROUP BY incident_id, is_new
HAVING is_new OR changed_columns IS NOT NULL
