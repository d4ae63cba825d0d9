-- One row per occurrence of a content word in a dated record.
SELECT *
FROM {{dated_records}}, unnest(regexp_split_to_array(lower(content), '[[:space:]]+')) AS t(word)
WHERE length(word) > 3 AND word NOT IN {{common_words}}
