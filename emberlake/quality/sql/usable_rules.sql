-- The proposed rules of the sets in which every rule is complete and fits its column.
SELECT rules.*
FROM quality_rules AS rules
LEFT JOIN ${incident_columns} AS checked ON checked.column_name = rules.column_name
LEFT JOIN ${incident_columns} AS earlier ON earlier.column_name = rules.start_column
QUALIFY bool_and(coalesce(rule_id <> '' AND CASE check_kind
    WHEN 'not_null' THEN checked.kind IS NOT NULL
    WHEN 'unique' THEN checked.kind IS NOT NULL
    WHEN 'allowed_values' THEN checked.kind = 'text' AND allowed_values IS NOT NULL
    WHEN 'greater_than_or_equal' THEN checked.kind = 'number' AND min_value IS NOT NULL
    WHEN 'range' THEN checked.kind = 'number' AND min_value IS NOT NULL AND max_value IS NOT NULL
    WHEN 'time_order' THEN checked.kind = 'time' AND earlier.kind = 'time'
END, false)) OVER (PARTITION BY rule_set)
