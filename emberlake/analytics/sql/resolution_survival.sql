WITH observed AS (
    SELECT severity, category, resolved_at,
        floor(epoch_us(coalesce(resolved_at, max(greatest(created_at, resolved_at)) OVER ())) / 1e6)
            - floor(epoch_us(created_at) / 1e6) AS lasted
    FROM ${silver_incidents}
), exits AS (
    SELECT severity, category, lasted, count(*) AS leaving, count(resolved_at) AS resolved,
        sum(count(*)) OVER (PARTITION BY severity, category ORDER BY lasted DESC) AS at_risk
    FROM observed
    GROUP BY severity, category, lasted
)
SELECT severity, category, horizon_minutes, sum(leaving)::BIGINT AS incident_count,
    sum(if(lasted <= 60 * horizon_minutes, resolved, 0))::BIGINT AS resolved_by_horizon,
    product(if(lasted <= 60 * horizon_minutes, 1 - resolved / at_risk, 1)) AS unresolved_probability
FROM (SELECT *, unnest([15, 60, 240, 1440, 10080]) AS horizon_minutes FROM exits)
GROUP BY ALL
