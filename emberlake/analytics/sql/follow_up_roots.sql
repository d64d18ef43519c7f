WITH RECURSIVE valid AS MATERIALIZED ${valid_incidents},
links AS MATERIALIZED (
    SELECT child.incident_id, parent.incident_id AS parent_id
    FROM valid AS child
    LEFT JOIN valid AS parent ON parent.incident_id
        = nullif(regexp_extract(child.description, 'Follow-up of (INC-[0-9]+)', 1), '')
), descent(incident_id, root_id, depth) AS (
    SELECT incident_id, incident_id, 0::BIGINT FROM links WHERE parent_id IS NULL
    UNION ALL
    SELECT links.incident_id, root_id, depth + 1
    FROM descent JOIN links ON parent_id = descent.incident_id
)
SELECT incident_id, parent_id, root_id, depth, root_id IS NULL AS in_loop
FROM links LEFT JOIN descent USING (incident_id)
