WITH RECURSIVE silver AS MATERIALIZED ${silver_incidents},
ties AS (
    SELECT incident_id, region, epoch_us(created_at) AS moment,
        unnest(['service ' || nullif(service, ''), 'cause ' || cause]) AS tie
    FROM silver
    WHERE region <> ''
), links AS MATERIALIZED (
    SELECT a.incident_id AS near, b.incident_id AS far
    FROM ties AS a JOIN ties AS b USING (region, tie)
    WHERE abs(a.moment - b.moment) <= 10 * 60000000
), reachable(incident_id, member) AS (
    SELECT incident_id, incident_id FROM silver
    UNION
    SELECT incident_id, far FROM reachable JOIN links ON near = member
)
SELECT reachable.incident_id, first(member ORDER BY created_at, member) AS cascade_id,
    count(*) AS cascade_size, count(DISTINCT nullif(service, '')) AS cascade_services
FROM reachable JOIN silver ON silver.incident_id = member
GROUP BY ALL
