SELECT message_id, source, title, content, "timestamp", producer_timestamp, dataset_url, event_time
FROM {{decoded_messages}}
