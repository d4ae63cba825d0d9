SELECT
    source,
    time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start,
    window_start + INTERVAL 15 MINUTE AS window_end,
    count(*) AS count
FROM {{dated_messages}}
WHERE source NOT IN ('news_api', 'reddit', 'wikipedia', 'hackernews', 'public_dataset')
GROUP BY ALL
