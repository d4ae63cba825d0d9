WITH counts AS (
    SELECT
        time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(back) AS window_start,
        word,
        count(*) AS count
    FROM {{dated_messages}},
        unnest(regexp_split_to_array(lower(title), '[[:space:]]+')) AS t(word),
        unnest([0, 15, 30, 45]) AS u(back)
    WHERE length(word) > 3 AND word NOT IN {{common_words}}
    GROUP BY ALL
)
SELECT
    window_start,
    window_start + INTERVAL 60 MINUTE AS window_end,
    (row_number() OVER (PARTITION BY window_start ORDER BY count DESC, word))::INTEGER AS rank,
    word,
    count
FROM counts
QUALIFY rank <= 10
