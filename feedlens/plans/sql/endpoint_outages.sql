WITH requests AS (
    SELECT DISTINCT
        fetch_id, url, fetch_time, status, coalesce(status BETWEEN 400 AND 599, true) AS failed
    FROM api_responses
),
ordered AS (
    SELECT
        *,
        count(*) FILTER (NOT failed) OVER history AS successes,
        lead(fetch_time) OVER history AS next_time
    FROM requests
    WINDOW history AS (PARTITION BY url ORDER BY fetch_time, fetch_id)
)
SELECT
    url,
    first(fetch_id ORDER BY fetch_time, fetch_id) AS first_fetch_id,
    count(*) AS failures,
    count(*) - count(status) AS no_replies,
    min(fetch_time) AS failed_from,
    max(fetch_time) AS failed_until,
    last(next_time ORDER BY fetch_time, fetch_id) AS recovered_at
FROM ordered
WHERE failed
GROUP BY url, successes
