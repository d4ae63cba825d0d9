-- Each word of each distinct stored title, once.
SELECT DISTINCT title, word
FROM feed_records, unnest(regexp_split_to_array(lower(title), '[[:space:]]+')) AS t(word)
WHERE length(word) > 3 AND word NOT IN {{common_words}}
