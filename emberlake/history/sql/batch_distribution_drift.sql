WITH bronze AS ${incident_states},
shares AS (
    SELECT batch_no, column_name, [cell] AS value, count(*) AS records,
        count(*) / sum(count(*)) OVER (PARTITION BY batch_no, column_name) AS share
    FROM ${with_silver_fields} UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (service, region, severity, category, status, source_system)
    )
    GROUP BY batch_no, column_name, cell
), mixes AS (
    SELECT batch_id, batch_no,
        unnest(['service', 'region', 'severity', 'category', 'status', 'source_system']) AS column_name
    FROM ${applied_deliveries}
), compared AS (
    SELECT batch_id, mixes.column_name, value,
        max(records) FILTER (shares.batch_no > 0) AS records,
        max(share) FILTER (shares.batch_no > 0) AS own,
        max(share) FILTER (shares.batch_no = 0) AS usual
    FROM mixes
    LEFT JOIN shares ON shares.column_name = mixes.column_name AND shares.batch_no IN (0, mixes.batch_no)
    GROUP BY ALL
)
SELECT batch_id, column_name, coalesce(sum(records), 0)::BIGINT AS batch_records,
    if(count(own) > 0 AND count(usual) > 0, sum(abs(coalesce(own, 0) - coalesce(usual, 0))) / 2, NULL)
        AS distance,
    count(own) FILTER (usual IS NULL) AS new_values
FROM compared
GROUP BY batch_id, column_name
