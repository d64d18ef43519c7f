WITH numbered_rows AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM ${valid_incidents}),
sources AS (
    SELECT row_no, source_system, count(*) OVER (PARTITION BY source_system) AS source_records
    FROM numbered_rows
)
SELECT source_system, column_name, if(cell IS NULL, 'missing', 'not_allowed') AS gap,
    count(*) AS violations, source_records, min(incident_id) AS first_incident_id
FROM ${incident_cells} JOIN sources USING (row_no)
WHERE (cell IS NULL AND column_name NOT IN ('resolved_at', 'root_cause', 'resolution', 'resolver_team'))
    OR (column_name = 'environment' AND cell NOT IN ('prod', 'staging', 'dev'))
GROUP BY ALL
