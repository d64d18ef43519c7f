WITH repaired AS (
    SELECT * EXCLUDE (quality_issues) REPLACE (
        upper(trim(severity, ' ')) AS severity,
        upper(trim(status, ' ')) AS status,
        lower(trim(category, ' ')) AS category)
    FROM ${tag_quality_issues}
    WHERE quality_issues <> ''
), input_rows AS (SELECT *, count(*) AS copies, 0 AS scope FROM repaired GROUP BY ALL)
SELECT * EXCLUDE (scope, row_issues, quality_issues),
    quality_issues AS remaining_issues, quality_issues = '' AS recovered
FROM ${with_standard_issues}
