WITH numbered_rows AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM incidents_raw),
issues AS (
    SELECT rule_set, row_no, incident_id, rule_id, min((check_kind = 'unique', rule_no)) AS place
    FROM ${proposed_rule_violations}
    GROUP BY ALL
)
SELECT rule_set, false AS refused, incident_id,
    string_agg(rule_id, ',' ORDER BY place) AS quality_issues
FROM issues
GROUP BY rule_set, row_no, incident_id
UNION ALL
SELECT DISTINCT rule_set, true, NULL, NULL
FROM quality_rules ANTI JOIN ${usable_rules} USING (rule_set)
