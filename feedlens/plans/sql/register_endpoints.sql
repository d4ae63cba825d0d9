WITH usage AS (
    SELECT
        url,
        count(DISTINCT fetch_id) AS requests,
        first(producer_id ORDER BY started_at DESC NULLS LAST, cycle_id DESC) AS producer_id
    FROM api_responses LEFT JOIN poll_cycles USING (cycle_id)
    GROUP BY url
)
SELECT
    url,
    source_type,
    coalesce(usage.requests, 0) AS requests,
    producer_id,
    CASE
        WHEN source_type IS NULL THEN 'unregistered'
        WHEN source_type NOT IN ('news_api', 'reddit', 'wikipedia', 'hackernews')
            THEN 'unknown_type'
        WHEN usage.requests IS NULL THEN 'idle'
        ELSE 'active'
    END AS state
FROM feed_endpoints FULL JOIN usage USING (url)
