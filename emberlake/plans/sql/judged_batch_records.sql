-- The CSV records of the applied deliveries, each delivery judged by itself.
WITH csv_lines AS (SELECT * FROM batch_csv_lines),
input_rows AS (
    SELECT *, delivery_id AS scope FROM ${csv_records} JOIN ${applied_deliveries} USING (delivery_id)
)
SELECT * EXCLUDE (file_name, line_no, line_text, cells, arrived_at, scope, row_issues)
FROM ${with_standard_issues}
