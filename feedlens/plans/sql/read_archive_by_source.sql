SELECT
    stored.*,
    stored.processing_timestamp - stored.producer_timestamp AS latency_seconds,
    event_time
FROM feed_records AS stored LEFT JOIN {{dated_records}} USING (record_id)
WHERE stored.source = 'reddit'
