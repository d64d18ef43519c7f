WITH judged AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM ${tag_quality_issues}),
numbered_rows AS (SELECT * EXCLUDE (quality_issues) FROM judged),
rejected AS (SELECT DISTINCT rule_set, row_no FROM ${proposed_rule_violations}),
trials AS (
    SELECT row_no, source_system, quality_issues <> '' AS was_rejected,
        unnest((SELECT list(DISTINCT rule_set) FROM ${usable_rules})) AS rule_set
    FROM judged
)
SELECT rule_set, source_system, count(*) AS total_records,
    count(*) FILTER (NOT was_rejected AND rejected.row_no IS NULL) AS accepted_by_both,
    count(rejected.row_no) FILTER (was_rejected) AS rejected_by_both,
    count(rejected.row_no) FILTER (NOT was_rejected) AS newly_rejected,
    count(*) FILTER (was_rejected AND rejected.row_no IS NULL) AS newly_accepted
FROM trials LEFT JOIN rejected USING (rule_set, row_no)
GROUP BY ALL
