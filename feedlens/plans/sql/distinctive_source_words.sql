WITH counts AS (
    SELECT source, word, count(*) AS count
    FROM feed_records, unnest(regexp_split_to_array(lower(content), '[[:space:]]+')) AS t(word)
    WHERE source IS NOT NULL AND length(word) > 3 AND word NOT IN {{common_words}}
    GROUP BY ALL
),
scored AS (
    SELECT
        *,
        count / sum(count) OVER (PARTITION BY source) AS own_share,
        sum(count) OVER (PARTITION BY word) / sum(count) OVER () AS feed_share,
        own_share * ln(own_share / feed_share) AS score
    FROM counts
)
SELECT
    source,
    (row_number() OVER (PARTITION BY source ORDER BY score DESC, word))::INTEGER AS rank,
    word, count, score
FROM scored
QUALIFY rank <= 20
