-- Every valid state of every incident, and whether it equals the one before. The full load is batch 0.
SELECT * EXCLUDE (content),
    lag(content) OVER (PARTITION BY incident_id ORDER BY batch_no) IS NOT DISTINCT FROM content
        AS is_resend
FROM (
    SELECT *, struct_pack(*COLUMNS(* EXCLUDE (batch_no, batch_id, arrived_at))) AS content
    FROM (
        SELECT *, 0 AS batch_no FROM ${valid_incidents}
        UNION ALL BY NAME
        SELECT * FROM ${valid_batch_rows}
    )
)
