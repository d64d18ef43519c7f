WITH states AS MATERIALIZED (
    SELECT *, batch_id IS NOT DISTINCT FROM 'week_03' AS is_withdrawn FROM ${incident_states}
), effects AS (
    SELECT incident_id,
        CASE WHEN NOT bool_or(is_withdrawn) THEN 'untouched'
            WHEN NOT arg_max(is_withdrawn, batch_no) THEN 'superseded'
            WHEN count(*) > 1 THEN 'restored' ELSE 'removed' END AS effect
    FROM states GROUP BY incident_id
), remaining AS (
    SELECT * EXCLUDE (batch_no, arrived_at, is_resend, is_withdrawn) FROM states WHERE NOT is_withdrawn
    QUALIFY batch_no = max(batch_no) OVER (PARTITION BY incident_id)
)
SELECT * EXCLUDE (effect, batch_id), effect, batch_id AS last_batch_id
FROM effects LEFT JOIN remaining USING (incident_id)
