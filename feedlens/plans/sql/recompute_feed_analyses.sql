WITH result_rows (query_name, window_start, label, count) AS (
    SELECT 'text_analysis', time_bucket(INTERVAL 10 MINUTE, event_time), word, count(*)
    FROM {{record_words}}
    GROUP BY ALL
    UNION ALL
    SELECT 'stats_analysis', time_bucket(INTERVAL 5 MINUTE, event_time), source, count(*)
    FROM {{dated_records}}
    GROUP BY ALL
    UNION ALL
    SELECT source || '_analysis', window_start, word, count FROM {{source_word_counts}}
    UNION ALL
    SELECT source || '_analysis', time_bucket(INTERVAL 30 MINUTE, event_time), dataset_url, count(*)
    FROM {{dated_records}}
    WHERE source = 'public_dataset'
    GROUP BY ALL
)
SELECT
    query_name,
    count(count) AS row_count,
    coalesce(sum(count), 0)::BIGINT AS total,
    min(window_start) AS first_window,
    max(window_start) AS last_window
FROM unnest([
    'text_analysis', 'stats_analysis', 'news_api_analysis', 'hackernews_analysis',
    'reddit_analysis', 'wikipedia_analysis', 'public_dataset_analysis'
]) AS t(query_name) LEFT JOIN result_rows USING (query_name)
GROUP BY query_name
