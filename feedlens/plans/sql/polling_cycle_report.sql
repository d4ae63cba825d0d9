SELECT
    cycle_id,
    producer_id,
    make_timestamp(epoch_us(started_at))::DATE AS run_date,
    count(*) FILTER (source <> 'public_dataset') AS api_records,
    api_records < 10 AS fell_back,
    count(source) AS pool_size,
    least(50, pool_size) AS sent_messages
FROM poll_cycles LEFT JOIN {{ingest_with_fallback}} USING (cycle_id)
GROUP BY cycle_id, producer_id, run_date
