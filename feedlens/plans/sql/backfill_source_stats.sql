SELECT
    grain_minutes,
    time_bucket(to_minutes(grain_minutes), event_time) AS window_start,
    source,
    count(*) AS record_count,
    avg(processing_timestamp - producer_timestamp) AS avg_latency,
    avg(length(coalesce(content, ''))) AS avg_content_length,
    max(length(coalesce(content, '')))::INTEGER AS max_content_length,
    min(length(coalesce(content, '')))::INTEGER AS min_content_length
FROM {{dated_records}}, unnest([5, 60, 1440]) AS t(grain_minutes)
GROUP BY ALL
