WITH counts AS (
    SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start, word,
        count(DISTINCT title) AS titles
    FROM {{dated_records}} JOIN {{title_words}} USING (title)
    GROUP BY ALL
),
compared AS (
    SELECT now.*, coalesce(sum(past.titles), 0)::BIGINT AS earlier
    FROM counts AS now LEFT JOIN counts AS past
        ON past.word = now.word
        AND past.hour_start < now.hour_start
        AND past.hour_start >= now.hour_start - INTERVAL 6 HOUR
    WHERE now.titles >= 2
    GROUP BY ALL
),
scored AS (SELECT *, 6 * (titles + 1) / (earlier + 6) AS score FROM compared)
SELECT
    hour_start,
    (row_number() OVER (PARTITION BY hour_start ORDER BY score DESC, word))::INTEGER AS rank,
    word, titles, earlier, score
FROM scored
QUALIFY rank <= 10
