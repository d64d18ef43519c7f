-- The raw incidents with their row_issues, and their quality_issues including uniqueness.
WITH input_rows AS (SELECT *, 0 AS scope FROM incidents_raw)
SELECT * EXCLUDE (scope) FROM ${with_standard_issues}
