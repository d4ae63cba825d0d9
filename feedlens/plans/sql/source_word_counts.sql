-- The word analysis of each API source over the stored records.
SELECT source, word, time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start, count(*) AS count
FROM {{dated_records}},
    unnest(string_split(if(source = 'reddit', title || ' ' || content, title), ' ')) AS t(word)
WHERE source = 'wikipedia' OR (source IN ('news_api', 'hackernews', 'reddit') AND length(word) > 3)
GROUP BY ALL
