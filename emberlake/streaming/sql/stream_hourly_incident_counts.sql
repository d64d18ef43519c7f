SELECT to_timestamp(floor(epoch_us(created_at) / 3600e6) * 3600) AS hour_start,
    trim(service, ' ') AS service, severity, count(*) AS report_count,
    coalesce(sum(affected_users), 0)::BIGINT AS affected_users, max(error_rate) AS max_error_rate
FROM ${stream_row_rule_routing}
WHERE destination = 'accepted'
GROUP BY ALL
