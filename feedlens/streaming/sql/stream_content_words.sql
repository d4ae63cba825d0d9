SELECT
    time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start,
    window_start + INTERVAL 10 MINUTE AS window_end,
    word AS words,
    count(*) AS count
FROM {{message_words}}
GROUP BY ALL
