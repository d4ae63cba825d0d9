WITH output_rows (query_name, window_start, count) AS (
    SELECT 'text_analysis', window_start, count FROM {{stream_content_words}}
    UNION ALL
    SELECT 'stats_analysis', window_start, record_count FROM {{stream_source_stats}}
    UNION ALL
    SELECT source || '_analysis', window_start, count FROM {{stream_headline_words}}
    UNION ALL
    SELECT 'reddit_analysis', window_start, count FROM {{stream_reddit_words}}
    UNION ALL
    SELECT 'wikipedia_analysis', window_start, count FROM {{stream_wikipedia_title_words}}
    UNION ALL
    SELECT 'public_dataset_analysis', window_start, count FROM {{stream_dataset_counts}}
    UNION ALL
    SELECT 'parquet_sink', NULL, 1 FROM feed_messages
)
SELECT
    query_name,
    count(count) AS row_count,
    coalesce(sum(count), 0)::BIGINT AS total,
    min(window_start) AS first_window,
    max(window_start) AS last_window
FROM unnest([
    'text_analysis', 'stats_analysis', 'news_api_analysis', 'hackernews_analysis',
    'reddit_analysis', 'wikipedia_analysis', 'public_dataset_analysis', 'parquet_sink'
]) AS t(query_name) LEFT JOIN output_rows USING (query_name)
GROUP BY query_name
