WITH lags AS (
    SELECT
        source,
        epoch_us(max(event_time) OVER (ORDER BY arrived_at, message_id)) - epoch_us(event_time)
            AS lag_micros
    FROM {{dated_messages}}
)
SELECT
    source,
    delay_minutes,
    count(*) AS messages,
    count(*) FILTER (lag_micros > delay_minutes * 60e6) AS late_messages,
    late_messages / messages AS late_share
FROM lags, unnest([1, 5, 10, 30, 60, 360]) AS t(delay_minutes)
GROUP BY source, delay_minutes
