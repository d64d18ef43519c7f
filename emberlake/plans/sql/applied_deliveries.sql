SELECT delivery_id, batch_id, arrived_at, row_number() OVER (ORDER BY arrival_no)::INT AS batch_no
FROM ${delivery_outcomes}
WHERE outcome = 'processed'
