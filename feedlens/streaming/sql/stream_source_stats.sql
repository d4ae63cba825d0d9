SELECT
    time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
    window_start + INTERVAL 5 MINUTE AS window_end,
    source,
    count(*) AS record_count,
    avg(processing_timestamp - producer_timestamp) AS avg_latency,
    avg(length(coalesce(content, ''))) AS avg_content_length,
    max(length(coalesce(content, '')))::INTEGER AS max_content_length,
    min(length(coalesce(content, '')))::INTEGER AS min_content_length
FROM {{dated_messages}}
GROUP BY ALL
