SELECT
    source,
    (row_number() OVER (PARTITION BY source ORDER BY count DESC, word, window_start))::INTEGER
        AS rank,
    word,
    window_start,
    window_start + INTERVAL 15 MINUTE AS window_end,
    count
FROM {{source_word_counts}}
QUALIFY rank <= 20
