WITH numbered_rows AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM ${incident_states}),
cells AS MATERIALIZED (
    SELECT batch_no, column_name, kind, cell, if(kind = 'number', try_cast(cell AS DOUBLE), NULL) AS number,
        count(cell) OVER (PARTITION BY batch_no, column_name, cell) AS copies
    FROM ${incident_cells} JOIN ${incident_columns} USING (column_name) JOIN numbered_rows USING (row_no)
), profiles AS (
    SELECT column_name, kind, count(*) = count(cell) AS is_full, max(copies) = 1 AS is_unique,
        list_sort(list(DISTINCT cell) FILTER (cell IS NOT NULL AND kind = 'text')) AS seen,
        min(number) FILTER (isfinite(number)) AS lowest, max(number) FILTER (isfinite(number)) AS highest
    FROM cells WHERE batch_no = 0 GROUP BY ALL HAVING count(cell) > 0
), rules AS (
    SELECT column_name, 'not_null' AS check_kind FROM profiles WHERE is_full
    UNION ALL BY NAME
    SELECT column_name, 'unique' AS check_kind FROM profiles WHERE kind = 'text' AND is_unique
    UNION ALL BY NAME
    SELECT column_name, 'allowed_values' AS check_kind, seen FROM profiles WHERE len(seen) <= 20
    UNION ALL BY NAME
    SELECT column_name, 'range' AS check_kind, lowest, highest FROM profiles WHERE lowest IS NOT NULL
), trials AS (
    SELECT *, CASE check_kind
        WHEN 'not_null' THEN batch_no IS NOT NULL AND cell IS NULL
        WHEN 'unique' THEN copies > 1
        WHEN 'allowed_values' THEN NOT list_contains(seen, cell)
        WHEN 'range' THEN number NOT BETWEEN lowest AND highest END AS breaks
    FROM rules LEFT JOIN (FROM cells WHERE batch_no > 0) USING (column_name)
)
SELECT column_name, check_kind, array_to_string(seen, ',') AS allowed_values,
    lowest AS min_value, highest AS max_value, count(batch_no) AS checked_records,
    count(*) FILTER (breaks) AS violations, count(DISTINCT batch_no) FILTER (breaks) AS failing_batches
FROM trials
GROUP BY ALL
