WITH islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY source, title ORDER BY event_time, record_id) AS place,
        place - row_number() OVER (
            PARTITION BY source, title, content ORDER BY event_time, record_id
        ) AS island
    FROM {{dated_records}}
    WHERE source <> '' AND title <> ''
)
SELECT
    source,
    title,
    row_number() OVER history AS revision,
    content,
    min(event_time) AS valid_from,
    lead(min(event_time)) OVER history AS valid_to,
    count(*) AS sightings
FROM islands
GROUP BY source, title, content, island
WINDOW history AS (PARTITION BY source, title ORDER BY min(place))
