WITH worked AS (
    SELECT * FROM ${silver_incidents} WHERE resolver_team IS NOT NULL AND resolved_at IS NOT NULL
), loads AS (
    SELECT own.incident_id, own.resolver_team, own.created_date, own.created_at, count(*) AS active
    FROM worked AS own
    JOIN worked AS other ON other.resolver_team = own.resolver_team
        AND other.created_at <= own.created_at AND own.created_at < other.resolved_at
    GROUP BY ALL
)
SELECT resolver_team, created_date AS load_date, count(*) AS started_count,
    max(active) AS peak_active, first(created_at ORDER BY active DESC, created_at) AS peak_at
FROM loads
GROUP BY ALL
