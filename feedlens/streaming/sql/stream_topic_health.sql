WITH timed AS (
    SELECT *, processing_timestamp - producer_timestamp AS latency FROM {{decoded_messages}}
)
SELECT
    topic_partition,
    time_bucket(INTERVAL 5 MINUTE, arrived_at) AS window_start,
    count(*) AS messages,
    sum(strlen(coalesce(value, '')))::BIGINT AS value_bytes,
    count(*) - count(event_time) AS undated,
    avg(latency) FILTER (isfinite(latency)) AS avg_latency,
    max(latency) FILTER (isfinite(latency)) AS max_latency
FROM timed
GROUP BY ALL
