WITH reports AS (SELECT * FROM ${worded_incidents} WHERE len(words) > 0)
SELECT again.incident_id, again.service, again.region, original.incident_id AS original_incident_id,
    len(list_intersect(again.words, original.words)) / len(list_distinct(again.words || original.words))
        AS similarity
FROM reports AS again
JOIN reports AS original ON original.service = again.service AND original.region = again.region
    AND epoch_us(again.created_at) - epoch_us(original.created_at) BETWEEN 0 AND 15 * 60000000
WHERE (original.created_at < again.created_at OR original.incident_id < again.incident_id)
    AND similarity >= 0.8
QUALIFY row_number() OVER (
    PARTITION BY again.incident_id ORDER BY original.created_at, original.incident_id
) = 1
