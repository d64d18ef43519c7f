WITH bronze AS (
    SELECT *, 1 AS version FROM ${valid_incidents}
    UNION ALL BY NAME
    SELECT *, 2 AS version FROM ${snapshot_upsert}
), silver AS ${with_report_fields},
sizes AS MATERIALIZED (
    SELECT version, count(*) FILTER (blocks_silver) = 0 AS sound, count(incident_id) AS incidents,
        count(*) FILTER (has_resolution) AS resolved,
        count(DISTINCT (created_date, service, region, severity)) FILTER (incident_id IS NOT NULL)
            AS summary_rows,
        count(DISTINCT (resolution_date, service, severity)) FILTER (has_resolution) AS resolution_rows
    FROM unnest([1, 2]) AS versions(version) LEFT JOIN silver USING (version)
    GROUP BY version
), candidates(task, version, sound, passes_gates, records, covered) AS (
    SELECT 'silver', version, sound, sound, incidents, incidents FROM sizes
    UNION ALL
    SELECT 'gold_summary', version, sound, sound AND incidents > 0, summary_rows, incidents FROM sizes
    UNION ALL
    SELECT 'gold_resolution', version, sound, sound AND resolved > 0, resolution_rows, resolved FROM sizes
), outcomes AS (
    SELECT *,
        CASE WHEN task <> 'silver' AND NOT sound THEN 'SKIPPED'
            WHEN NOT passes_gates OR pass_no < built_in THEN 'FAILED'
            WHEN pass_no = built_in THEN 'SUCCESS' ELSE 'CURRENT' END AS status
    FROM unnest([1, 2, 3, 4]) AS passes(pass_no)
    JOIN (SELECT *, if(version = 2 AND task = 'gold_resolution', 3, version) AS built_in FROM candidates)
        ON version = least(pass_no, 2)
)
SELECT pass_no, task, status,
    max(version) FILTER (status = 'SUCCESS') OVER so_far AS bronze_version,
    arg_max(records, pass_no) FILTER (status = 'SUCCESS') OVER so_far AS published_records,
    arg_max(covered, pass_no) FILTER (status = 'SUCCESS') OVER so_far AS incidents_covered,
    (count(*) FILTER (status = 'SUCCESS') OVER so_far)::INT AS published_versions
FROM outcomes
WINDOW so_far AS (PARTITION BY task ORDER BY pass_no)
