SELECT
    dataset_url,
    time_bucket(INTERVAL 30 MINUTE, event_time) AS window_start,
    window_start + INTERVAL 30 MINUTE AS window_end,
    count(*) AS count
FROM {{dated_messages}}
WHERE source = 'public_dataset'
GROUP BY ALL
