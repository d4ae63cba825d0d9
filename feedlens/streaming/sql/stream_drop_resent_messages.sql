SELECT value, source, event_time, min(message_id) AS message_id
FROM {{dated_messages}}
GROUP BY ALL
