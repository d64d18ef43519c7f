WITH attendance AS (
    SELECT *, count(*) OVER (PARTITION BY service) AS occasions
    FROM (
        SELECT DISTINCT service, region, cause, floor(epoch_us(created_at) / 3600e6) AS hour_no
        FROM ${silver_incidents}
        WHERE service IS NOT NULL AND region IS NOT NULL AND cause IS NOT NULL
    )
)
SELECT a.service AS service_a, b.service AS service_b, count(*) AS shared_occasions,
    a.occasions AS occasions_a, b.occasions AS occasions_b,
    count(*) / (a.occasions + b.occasions - count(*)) AS overlap
FROM attendance AS a JOIN attendance AS b USING (region, cause, hour_no)
WHERE a.service < b.service
GROUP BY a.service, b.service, a.occasions, b.occasions
HAVING count(*) >= 2
