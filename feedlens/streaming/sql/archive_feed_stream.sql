SELECT
    message_id,
    nullif(source, '') AS source,
    title, content, "timestamp", producer_timestamp, dataset_url, processing_timestamp,
    processing_timestamp - producer_timestamp AS latency_seconds,
    event_time
FROM {{decoded_messages}}
