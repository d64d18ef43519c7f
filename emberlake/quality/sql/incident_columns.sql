-- The position, name and kind of each incident column.
SELECT position, column_name,
    CASE WHEN column_name LIKE '%\_at' ESCAPE '\' THEN 'time'
        WHEN position BETWEEN 10 AND 15 THEN 'number' ELSE 'text' END AS kind
FROM unnest([
    'incident_id', 'created_at', 'resolved_at', 'service', 'region', 'severity', 'category',
    'status', 'description', 'affected_users', 'error_rate', 'latency_ms', 'request_volume',
    'cpu_utilization', 'memory_utilization', 'root_cause', 'resolution', 'resolver_team',
    'source_system', 'environment', 'created_by', 'ingested_at'
]) WITH ORDINALITY AS listed(column_name, position)
