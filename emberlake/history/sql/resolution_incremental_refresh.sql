WITH bronze AS (
    SELECT *, max(batch_no) OVER (PARTITION BY incident_id) AS last_batch_no FROM ${incident_states}
), states AS ${with_report_fields},
silver AS (SELECT * FROM states WHERE batch_no = last_batch_no)
SELECT *, EXISTS (
    SELECT 1 FROM states
    WHERE has_resolution AND last_batch_no > 0 AND batch_no IN (0, last_batch_no)
        AND states.resolution_date = final.resolution_date
        AND states.service IS NOT DISTINCT FROM final.service
        AND states.severity IS NOT DISTINCT FROM final.severity
) AS restated
FROM ${daily_resolution} AS final
