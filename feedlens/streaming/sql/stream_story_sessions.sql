WITH moments AS (
    SELECT
        source, title, event_time,
        count(*) AS messages,
        lag(event_time) OVER (PARTITION BY source, title ORDER BY event_time) AS seen_before
    FROM {{dated_messages}}
    WHERE source <> '' AND title <> ''
    GROUP BY source, title, event_time
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (event_time > seen_before + INTERVAL 30 MINUTE)
            OVER (PARTITION BY source, title ORDER BY event_time) AS session
    FROM moments
)
SELECT
    source,
    title,
    min(event_time) AS first_seen,
    max(event_time) AS last_seen,
    sum(messages)::BIGINT AS sightings
FROM numbered
GROUP BY source, title, session
