SELECT
    source,
    event_time AS silent_from,
    lead(event_time) OVER (PARTITION BY source ORDER BY event_time) AS silent_until
FROM {{dated_messages}}
QUALIFY source IS NOT NULL
    AND coalesce(silent_until, max(event_time) OVER ()) > event_time + INTERVAL 15 MINUTE
