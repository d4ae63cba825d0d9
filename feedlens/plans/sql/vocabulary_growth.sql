WITH used AS (
    SELECT
        source, word,
        event_time::DATE AS event_date,
        min(event_time::DATE) OVER (PARTITION BY source, word) AS first_day
    FROM {{record_words}}
),
daily AS (
    SELECT
        source, event_date,
        count(*) AS occurrences,
        count(DISTINCT word) AS distinct_words,
        count(DISTINCT word) FILTER (event_date = first_day) AS new_words
    FROM used
    GROUP BY ALL
)
SELECT *, (sum(new_words) OVER (PARTITION BY source ORDER BY event_date))::BIGINT AS known_words
FROM daily
