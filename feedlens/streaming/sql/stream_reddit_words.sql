SELECT
    words,
    time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start,
    window_start + INTERVAL 15 MINUTE AS window_end,
    count(*) AS count
FROM {{dated_messages}}, unnest(string_split(title || ' ' || content, ' ')) AS t(words)
WHERE source = 'reddit' AND length(words) > 3
GROUP BY ALL
