WITH bronze AS (
    SELECT * FROM ${valid_batch_rows} QUALIFY batch_no = max(batch_no) OVER (PARTITION BY incident_id)
), silver AS ${with_report_fields}
SELECT * FROM ${daily_summary}
