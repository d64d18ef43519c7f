WITH loads AS (
    SELECT [1, 3] AS phases, count(*) AS total, count(*) FILTER (quality_issues = '') AS valid
    FROM ${judged_incidents}
    UNION ALL
    SELECT [2, 4], count(*), count(*) FILTER (quality_issues = '') FROM ${judged_batch_rows}
    UNION ALL
    SELECT [5], 0, 0
), stored AS (
    SELECT false AS merged, status, affected_users FROM ${valid_incidents}
    UNION ALL
    SELECT true, status, affected_users FROM ${snapshot_upsert}
), batches AS (SELECT count(*) FROM ${applied_deliveries})
SELECT phase, total AS total_records, valid AS valid_records, total - valid AS invalid_records,
    count(merged) AS bronze_records, count(*) FILTER (status = 'OPEN') AS open_records,
    coalesce(sum(affected_users), 0)::BIGINT AS bronze_affected_users,
    if(phase = 1, 0, (FROM batches)) AS recorded_batches,
    if(phase IN (1, 3), 0, (FROM batches)) AS contained_batches
FROM (SELECT unnest(phases) AS phase, total, valid FROM loads)
LEFT JOIN stored ON merged = (phase NOT IN (1, 3))
GROUP BY phase, total, valid
