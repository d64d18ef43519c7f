SELECT * EXCLUDE (seconds, resolution_date, has_resolution, blocks_silver, cause),
    NOT bool_or(blocks_silver) OVER () AS published
FROM ${silver_incidents}
