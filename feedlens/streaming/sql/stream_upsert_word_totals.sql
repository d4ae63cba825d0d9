WITH found AS (
    SELECT word, event_time, false AS on_topic FROM {{record_words}}
    UNION ALL
    SELECT word, event_time, true FROM {{message_words}}
)
SELECT
    word,
    count(*) AS total,
    count(*) FILTER (on_topic) AS streamed,
    min(event_time) AS first_seen,
    max(event_time) AS last_seen
FROM found
GROUP BY word
