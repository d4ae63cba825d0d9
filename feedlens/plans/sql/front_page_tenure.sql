WITH shown AS (
    SELECT url, item_id, fetch_id, fetch_time, min(position) AS rank
    FROM {{listed_stories}}
    GROUP BY ALL
)
SELECT
    url,
    item_id,
    count(*) AS polls,
    min(rank) AS best_rank,
    avg(rank) AS avg_rank,
    min(fetch_time) AS first_time,
    max(fetch_time) AS last_time,
    first(fetch_time ORDER BY rank, fetch_time) AS peak_time
FROM shown
GROUP BY url, item_id
