WITH first_fetches AS (
    SELECT arg_min(record_id, event_time) FROM {{dated_records}} GROUP BY source, title, content
)
SELECT
    time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start,
    window_start + INTERVAL 10 MINUTE AS window_end,
    word,
    count(*) AS count,
    count(DISTINCT record_id) AS texts
FROM {{record_words}}
WHERE record_id IN (FROM first_fetches)
GROUP BY ALL
