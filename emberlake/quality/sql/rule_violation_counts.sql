WITH rules AS (
    SELECT unnest(rule_ids) AS rule_id, rule_severity
    FROM (VALUES
        ('critical', ['incident_id_not_null', 'incident_id_unique', 'created_at_not_null',
            'resolved_at_after_created_at']),
        ('high', ['severity_valid', 'category_valid', 'status_valid', 'affected_users_non_negative',
            'error_rate_range', 'cpu_utilization_range', 'memory_utilization_range']),
        ('medium', ['latency_non_negative', 'request_volume_non_negative'])
    ) AS labels(rule_severity, rule_ids)
), by_source AS (
    SELECT rule_id, source_system, count(*) AS hits, count(*) FILTER (quality_issues = rule_id) AS sole
    FROM (SELECT unnest(string_split(quality_issues, ',')) AS rule_id, * FROM ${tag_quality_issues})
    GROUP BY ALL
)
SELECT rule_id, rule_severity,
    coalesce(sum(hits), 0)::BIGINT AS violations,
    coalesce(sum(sole), 0)::BIGINT AS sole_violations,
    first(source_system ORDER BY hits DESC, source_system) FILTER (source_system IS NOT NULL)
        AS top_source
FROM rules LEFT JOIN by_source USING (rule_id)
GROUP BY ALL
