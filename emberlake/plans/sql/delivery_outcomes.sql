-- Every delivery with its place in arrival order and whether it is refused, skipped or processed.
SELECT *, row_number() OVER (ORDER BY arrived_at, delivery_id) AS arrival_no,
    CASE WHEN NOT regexp_full_match(batch_id, '[A-Za-z0-9][A-Za-z0-9_-]*') THEN 'refused'
        WHEN row_number() OVER (PARTITION BY batch_id ORDER BY arrived_at, delivery_id) > 1
            THEN 'skipped'
        ELSE 'processed' END AS outcome
FROM batch_deliveries
