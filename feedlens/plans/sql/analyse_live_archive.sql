WITH marked AS (
    SELECT
        source,
        event_time,
        source IS NOT NULL AND title <> '' AND event_time IS NOT NULL AS is_sighting,
        row_number() OVER history = 1 AS is_first,
        content IS DISTINCT FROM lag(content) OVER history AS is_changed
    FROM {{archive_feed_stream}}
    WINDOW history AS (PARTITION BY source, title ORDER BY event_time NULLS LAST, message_id)
)
SELECT
    source,
    count(*) AS archived_rows,
    count(DISTINCT time_bucket(INTERVAL 5 MINUTE, event_time)) AS windows,
    count(event_time) AS counted_records,
    count(*) FILTER (is_sighting AND (is_first OR is_changed)) AS revisions,
    count(*) FILTER (is_sighting AND is_first) AS stories,
    count(*) AS replayed_messages
FROM marked
GROUP BY source
