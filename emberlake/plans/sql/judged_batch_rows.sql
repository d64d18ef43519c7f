-- The typed rows of the applied deliveries, each delivery judged by itself.
WITH input_rows AS (
    SELECT *, delivery_id AS scope FROM batch_rows JOIN ${applied_deliveries} USING (delivery_id)
)
SELECT * EXCLUDE (delivery_id, scope, row_issues) FROM ${with_standard_issues}
