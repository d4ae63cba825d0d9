SELECT
    run_date,
    count(*) AS cycles,
    count(*) FILTER (fell_back) AS fallback_cycles,
    count(*) FILTER (pool_size = 0) AS empty_cycles,
    sum(sent_messages)::BIGINT AS sent_messages,
    sum(sent_messages)::BIGINT AS archived_rows
FROM {{polling_cycle_report}}
GROUP BY run_date
