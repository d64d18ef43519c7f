WITH silver AS ${silver_incidents}
SELECT again.incident_id, again.service, again.cause, again.created_at,
    fix.incident_id AS previous_incident_id, fix.resolved_at AS previous_resolved_at,
    fix.resolution AS previous_resolution
FROM silver AS again
JOIN silver AS fix ON fix.service = again.service AND fix.cause = again.cause
    AND epoch_us(again.created_at) - epoch_us(fix.resolved_at) BETWEEN 0 AND 7 * 86400000000
QUALIFY row_number() OVER (
    PARTITION BY again.incident_id ORDER BY fix.resolved_at DESC, fix.incident_id
) = 1
