WITH tokens AS (
    SELECT
        content, place,
        if(length(token) > 3 AND token NOT IN {{common_words}}, token, NULL) AS word
    FROM (SELECT DISTINCT content FROM feed_records),
        unnest(regexp_split_to_array(lower(content), '[[:space:]]+'))
            WITH ORDINALITY AS t(token, place)
),
runs AS (
    SELECT
        content,
        word || ' ' || lead(word) OVER text AS two,
        two || ' ' || lead(word, 2) OVER text AS three
    FROM tokens
    WINDOW text AS (PARTITION BY content ORDER BY place)
)
SELECT phrase, size, count(DISTINCT content) AS texts, count(*) AS count
FROM (SELECT content, unnest([two, three]) AS phrase, unnest([2, 3]) AS size FROM runs)
WHERE phrase IS NOT NULL
GROUP BY phrase, size
HAVING texts >= 3
