WITH offered AS (
    SELECT 'stored' AS origin, record_id AS origin_id, * EXCLUDE (record_id) FROM feed_records
    UNION ALL BY NAME
    SELECT 'topic' AS origin, message_id AS origin_id, * FROM {{dated_messages}}
)
SELECT
    origin, origin_id, source, title, content, "timestamp", producer_timestamp, dataset_url,
    processing_timestamp
FROM offered
QUALIFY origin = 'stored' OR 1 = row_number() OVER (
    PARTITION BY source, title, content, "timestamp", producer_timestamp, dataset_url
    ORDER BY origin, arrived_at, origin_id
)
