SELECT event_time::DATE AS event_date, word, count(*) AS count
FROM {{record_words}}
WHERE word NOT IN (SELECT trim(lower(word), ' ') FROM stop_words WHERE word IS NOT NULL)
GROUP BY ALL
