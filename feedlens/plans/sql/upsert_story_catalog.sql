WITH sightings AS (
    SELECT source, title, content, event_time, true AS stored FROM {{dated_records}}
    UNION ALL
    SELECT source, title, content, event_time, false FROM {{dated_messages}}
)
SELECT
    source,
    title,
    min(event_time) AS first_seen,
    max(event_time) AS last_seen,
    count(*) AS sightings,
    first(content ORDER BY event_time DESC, content DESC NULLS LAST) AS latest_content,
    CASE WHEN bool_and(stored) THEN 'unchanged' WHEN bool_or(stored) THEN 'updated'
        ELSE 'inserted' END AS change
FROM sightings
WHERE source <> '' AND title <> ''
GROUP BY source, title
