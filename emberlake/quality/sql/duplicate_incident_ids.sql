WITH repeats AS (
    SELECT incident_id, count(*) AS row_count FROM incidents_raw GROUP BY ALL HAVING count(*) > 1
), numbered_rows AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, * FROM (SELECT DISTINCT * FROM incidents_raw)
), variety AS (
    SELECT incident_id, column_name, count(*) AS distinct_rows, count(DISTINCT [cell]) AS variants
    FROM ${incident_cells}
    GROUP BY ALL
)
SELECT repeats.incident_id, row_count, distinct_rows,
    coalesce(string_agg(column_name, ',' ORDER BY position) FILTER (variants > 1), '')
        AS conflicting_columns,
    dense_rank() OVER (ORDER BY row_count DESC)::INT AS frequency_rank
FROM repeats
JOIN variety ON repeats.incident_id IS NOT DISTINCT FROM variety.incident_id
JOIN ${incident_columns} USING (column_name)
GROUP BY repeats.incident_id, row_count, distinct_rows
