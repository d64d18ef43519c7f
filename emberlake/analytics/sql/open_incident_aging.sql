SELECT resolver_team, severity,
    CASE WHEN age_days < 1 THEN 'under_1d' WHEN age_days < 7 THEN '1d_to_7d'
        WHEN age_days < 30 THEN '7d_to_30d' ELSE '30d_or_more' END AS age_band,
    count(*) AS open_count,
    coalesce(sum(affected_users), 0)::BIGINT AS affected_users,
    first(incident_id ORDER BY created_at, incident_id) AS oldest_incident_id,
    min(created_at) AS oldest_created_at
FROM (
    SELECT *, (epoch_us(max(created_at) OVER ()) - epoch_us(created_at)) // 86400000000 AS age_days
    FROM ${snapshot_upsert}
)
WHERE status = 'OPEN'
GROUP BY ALL
