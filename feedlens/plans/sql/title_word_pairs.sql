WITH words AS (SELECT *, count(*) OVER (PARTITION BY word) AS titles FROM {{title_words}})
SELECT
    a.word AS word_a,
    b.word AS word_b,
    count(*) AS titles,
    a.titles AS titles_a,
    b.titles AS titles_b,
    count(*) * (SELECT count(DISTINCT title) FROM words) / (a.titles * b.titles) AS lift
FROM words AS a JOIN words AS b ON a.title = b.title AND a.word < b.word
GROUP BY a.word, b.word, a.titles, b.titles
HAVING count(*) >= 2
