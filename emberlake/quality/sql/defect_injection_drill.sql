WITH trials AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, incident_id AS original_id, *
    FROM (
        SELECT unnest(['none', 'severity', 'affected_users', 'error_rate', 'cpu_utilization',
            'memory_utilization', 'resolved_at', 'incident_id', 'status']) AS defect, *
        FROM ${valid_incidents}
    )
), numbered_rows AS (
    SELECT * EXCLUDE (original_id, defect) REPLACE (
        if(defect = 'severity', 'SEV99', severity) AS severity,
        if(defect = 'affected_users', -500, affected_users) AS affected_users,
        if(defect = 'error_rate', 135.5, error_rate) AS error_rate,
        if(defect = 'cpu_utilization', 125, cpu_utilization) AS cpu_utilization,
        if(defect = 'memory_utilization', -10, memory_utilization) AS memory_utilization,
        if(defect = 'resolved_at', created_at - INTERVAL 30 MINUTE, resolved_at) AS resolved_at,
        if(defect = 'incident_id', NULL, incident_id) AS incident_id,
        if(defect = 'status', 'UNKNOWN', status) AS status)
    FROM trials
), input_rows AS (SELECT *, 0 AS scope FROM numbered_rows),
rejected AS MATERIALIZED (
    SELECT rule_set, original_id, defect
    FROM (
        SELECT rule_set, row_no FROM ${proposed_rule_violations} WHERE check_kind <> 'unique'
        UNION
        SELECT NULL, row_no FROM ${with_standard_issues} WHERE row_issues <> ''
    ) JOIN trials USING (row_no)
), by_original AS (
    SELECT rule_set, original_id, list(defect) AS defects FROM rejected GROUP BY ALL
), pairings AS (
    SELECT rule_set, unnest(['severity', 'affected_users', 'error_rate', 'cpu_utilization',
        'memory_utilization', 'resolved_at', 'incident_id', 'status']) AS defect_column
    FROM (SELECT rule_set FROM ${usable_rules} UNION SELECT NULL)
), counted AS (
    SELECT pairings.rule_set, defect_column,
        (SELECT count(*) FROM trials WHERE defect = 'none') - count(*) FILTER ('none' IN defects)
            AS injected,
        count(*) FILTER (defect_column IN defects AND 'none' NOT IN defects) AS caught
    FROM pairings
    LEFT JOIN by_original ON pairings.rule_set IS NOT DISTINCT FROM by_original.rule_set
    GROUP BY pairings.rule_set, defect_column
)
SELECT *, injected - caught AS missed FROM counted
