SELECT
    run_date,
    source,
    count(*) AS gathered,
    count(DISTINCT cycle_id) FILTER (sent_messages < pool_size) AS sampled_cycles,
    fsum(sent_messages / pool_size) AS expected_sent,
    expected_sent / gathered AS sent_share
FROM {{ingest_with_fallback}} JOIN {{polling_cycle_report}} USING (cycle_id)
GROUP BY run_date, source
