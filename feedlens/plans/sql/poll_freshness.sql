WITH shown AS (
    SELECT DISTINCT
        url, source, title,
        dense_rank() OVER (PARTITION BY url ORDER BY fetch_time, fetch_id) AS poll
    FROM {{api_records}}
    WHERE title IS NOT NULL
),
compared AS (
    SELECT now.url, now.source, now.poll, count(*) AS listed, count(*) - count(past.title) AS fresh
    FROM shown AS now LEFT JOIN shown AS past
        ON past.url = now.url AND past.title = now.title AND past.poll = now.poll - 1
    WHERE now.poll > 1
    GROUP BY ALL
)
SELECT
    url,
    source,
    count(*) AS compared_polls,
    sum(listed)::BIGINT AS titles,
    sum(fresh)::BIGINT AS new_titles,
    count(*) FILTER (fresh = 0) AS stale_polls,
    new_titles / titles AS fresh_share
FROM compared
GROUP BY url, source
