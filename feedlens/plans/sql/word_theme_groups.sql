WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([word_a, word_b]) AS word, unnest([word_b, word_a]) AS neighbour
    FROM {{title_word_pairs}}
    WHERE 5 * titles >= titles_a + titles_b - titles
),
reached AS (
    SELECT word, word AS origin FROM links
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (word) WHERE origin < neighbour
),
themes AS (SELECT word, min(origin) AS theme FROM reached GROUP BY word),
degrees AS (SELECT word, count(*) AS links FROM links GROUP BY word)
SELECT word, theme, count(*) OVER (PARTITION BY theme) AS theme_words, links
FROM themes JOIN degrees USING (word)
