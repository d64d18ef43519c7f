WITH contents AS (
    SELECT 'raw' AS content, count(*) AS records, sum(affected_users) AS users FROM incidents_raw
    UNION ALL
    SELECT 'valid', count(*), sum(affected_users) FROM ${valid_incidents}
)
SELECT attempt, outcome, current_attempt, records AS current_records,
    coalesce(users, 0)::BIGINT AS current_affected_users, published_versions,
    (SELECT count(*) FROM incidents_raw) AS first_version_records
FROM (VALUES
    (1, 'published', 1, 'raw', 1), (2, 'published', 2, 'valid', 2),
    (3, 'audit_failed', 2, 'valid', 2), (4, 'version_exists', 2, 'valid', 2),
    (5, 'switch_failed', 2, 'valid', 2), (6, 'published', 6, 'valid', 3)
) AS attempts(attempt, outcome, current_attempt, content, published_versions)
JOIN contents USING (content)
