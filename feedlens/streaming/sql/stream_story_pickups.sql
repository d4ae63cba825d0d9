WITH sightings AS (
    SELECT message_id, source, trim(lower(title), ' ') AS headline, event_time
    FROM {{dated_messages}}
    WHERE headline <> ''
)
SELECT forum.*, max(news.event_time) AS news_time
FROM sightings AS forum JOIN sightings AS news
    ON news.headline = forum.headline
    AND news.event_time BETWEEN forum.event_time - INTERVAL 60 MINUTE AND forum.event_time
WHERE forum.source IN ('reddit', 'hackernews') AND news.source = 'news_api'
GROUP BY ALL
