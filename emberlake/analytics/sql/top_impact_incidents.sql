SELECT service, date_trunc('month', resolution_date)::DATE AS resolution_month,
    row_number() OVER (
        PARTITION BY service, resolution_month
        ORDER BY affected_users::HUGEINT * seconds DESC, incident_id
    )::INT AS impact_rank,
    incident_id, severity, affected_users, incident_duration_minutes AS duration_minutes,
    affected_users::HUGEINT * seconds / 60 AS user_minutes
FROM ${silver_incidents}
WHERE has_resolution AND affected_users IS NOT NULL
QUALIFY impact_rank <= 5
