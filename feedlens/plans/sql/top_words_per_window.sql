WITH counts AS (
    SELECT time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start, word, count(*) AS count
    FROM {{record_words}}
    GROUP BY ALL
)
SELECT
    window_start,
    window_start + INTERVAL 10 MINUTE AS window_end,
    (row_number() OVER (PARTITION BY window_start ORDER BY count DESC, word))::INTEGER AS rank,
    word,
    count
FROM counts
QUALIFY rank <= 20
