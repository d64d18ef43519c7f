WITH silver AS ${silver_incidents}
SELECT *, bool_and(incident_count = resolved_count + open_count) OVER () AS published
FROM ${daily_summary}
