-- Each usable proposed rule with each row of numbered_rows that breaks it.
WITH cells AS MATERIALIZED (
    SELECT *, count(cell) OVER (PARTITION BY column_name, cell) AS copies FROM ${incident_cells}
)
SELECT rule_set, rule_no, rule_id, check_kind, own.row_no, own.incident_id
FROM ${usable_rules} AS rules
JOIN cells AS own ON own.column_name = rules.column_name
LEFT JOIN cells AS earlier ON earlier.row_no = own.row_no AND earlier.column_name = start_column
WHERE CASE check_kind
    WHEN 'not_null' THEN own.cell IS NULL
    WHEN 'unique' THEN own.copies > 1
    WHEN 'allowed_values' THEN NOT list_contains(allowed_values, own.cell)
    WHEN 'greater_than_or_equal' THEN try_cast(own.cell AS DOUBLE) < min_value
    WHEN 'range' THEN try_cast(own.cell AS DOUBLE) NOT BETWEEN min_value AND max_value
    WHEN 'time_order' THEN try_cast(own.cell AS TIMESTAMPTZ) <= try_cast(earlier.cell AS TIMESTAMPTZ)
END
