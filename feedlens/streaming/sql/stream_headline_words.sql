SELECT
    source,
    title_words,
    time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start,
    window_start + INTERVAL 15 MINUTE AS window_end,
    count(*) AS count
FROM {{dated_messages}}, unnest(string_split(title, ' ')) AS t(title_words)
WHERE source IN ('news_api', 'hackernews') AND length(title_words) > 3
GROUP BY ALL
