WITH bronze AS (
    SELECT updates.*, applied.batch_no AS after_batch
    FROM ${valid_batch_rows} AS updates
    JOIN ${applied_deliveries} AS applied ON updates.batch_no <= applied.batch_no
    QUALIFY updates.batch_no = max(updates.batch_no) OVER (PARTITION BY after_batch, incident_id)
), sizes AS (
    SELECT applied.batch_no, applied.batch_id,
        count(incident_id) AS bronze_records,
        count(*) FILTER (blocks_silver) AS blocking_records,
        count(DISTINCT (created_date, service, region, severity)) FILTER (incident_id IS NOT NULL)
            AS summary_groups,
        count(DISTINCT (resolution_date, service, severity)) FILTER (has_resolution)
            AS resolution_groups
    FROM ${applied_deliveries} AS applied
    LEFT JOIN ${with_report_fields} ON after_batch = applied.batch_no
    GROUP BY ALL
)
SELECT batch_id, bronze_records, blocking_records, blocking_records = 0 AS silver_published,
    arg_max(bronze_records, batch_no) FILTER (blocking_records = 0) OVER so_far AS silver_records,
    arg_max(summary_groups, batch_no) FILTER (blocking_records = 0 AND summary_groups > 0)
        OVER so_far AS summary_rows,
    arg_max(resolution_groups, batch_no) FILTER (blocking_records = 0 AND resolution_groups > 0)
        OVER so_far AS resolution_rows
FROM sizes
WINDOW so_far AS (ORDER BY batch_no)
