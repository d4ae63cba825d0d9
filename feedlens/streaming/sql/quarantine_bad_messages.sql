SELECT
    message_id, arrived_at, value,
    CASE
        WHEN coalesce(text, '') = '' THEN 'empty'
        WHEN doc IS NULL THEN 'unreadable'
        WHEN event_time IS NULL THEN 'no_event_time'
        WHEN coalesce(source, '') = '' THEN 'no_source'
    END AS reason
FROM {{decoded_messages}}
WHERE reason IS NOT NULL
