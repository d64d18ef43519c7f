WITH RECURSIVE blame AS MATERIALIZED (
    SELECT lower(service) AS source, string_split(cause, ' ')[2] AS target, count(*) AS weight
    FROM ${silver_incidents}
    WHERE cause LIKE 'upstream %' AND source <> '' AND source <> target
    GROUP BY ALL
), services AS MATERIALIZED (SELECT source AS service FROM blame UNION SELECT target FROM blame),
everyone AS (SELECT list(service) AS services, count(*) AS n FROM services),
shares AS MATERIALIZED (
    SELECT source, target, 0.85 * weight / sum(weight) OVER (PARTITION BY source) AS share FROM blame
    UNION ALL
    SELECT service, unnest((SELECT services FROM everyone)),
        if(service IN (SELECT source FROM blame), 0.15, 1) / (SELECT n FROM everyone)
    FROM services
), scores(service, score, iteration) AS (
    SELECT service, 1 / (SELECT n FROM everyone), 0 FROM services
    UNION ALL
    SELECT target, sum(score * share), iteration + 1
    FROM scores JOIN shares ON source = service
    WHERE iteration < 20
    GROUP BY target, iteration
)
SELECT service, coalesce(sum(weight), 0)::BIGINT AS times_blamed,
    count(source) AS blamed_by_services, score
FROM scores LEFT JOIN blame ON target = service
WHERE iteration = 20
GROUP BY ALL
