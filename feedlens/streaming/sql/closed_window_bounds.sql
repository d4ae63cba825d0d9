-- For each word of each closed window: its count without the late messages, and with them.
WITH worded AS MATERIALIZED (FROM {{message_words}}),
arrivals AS (
    SELECT
        message_id,
        max(event_time) OVER (ORDER BY arrived_at, message_id) - INTERVAL 10 MINUTE >= event_time
            AS late
    FROM (SELECT DISTINCT message_id, arrived_at, event_time FROM worded)
),
counts AS (
    SELECT
        time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start,
        window_start + INTERVAL 10 MINUTE AS window_end,
        word AS words,
        count(*) FILTER (NOT late) AS least,
        count(*) AS most
    FROM worded JOIN arrivals USING (message_id)
    GROUP BY ALL
)
FROM counts WHERE window_end <= (SELECT max(event_time) FROM worded) - INTERVAL 10 MINUTE
