WITH bronze AS (SELECT * FROM incidents_raw)
SELECT * FROM ${with_silver_fields}
