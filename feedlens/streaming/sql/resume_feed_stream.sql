SELECT
    source,
    count(*) AS archived_rows,
    count(*) AS distinct_messages,
    count(event_time) AS counted_records,
    count(DISTINCT time_bucket(INTERVAL 5 MINUTE, event_time)) AS windows
FROM {{archive_feed_stream}}
GROUP BY source
