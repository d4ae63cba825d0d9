WITH from_apis AS (
    SELECT cycle_id, fetch_id, position, source, title, content, "timestamp"
    FROM {{api_records}}
),
pooled AS (
    SELECT *, NULL AS dataset_url FROM from_apis
    UNION ALL
    SELECT cycle_id, download_id, position, source, NULL, content, "timestamp", dataset_url
    FROM {{dataset_records}}
    WHERE cycle_id NOT IN (SELECT cycle_id FROM from_apis GROUP BY cycle_id HAVING count(*) >= 10)
)
SELECT * FROM pooled WHERE cycle_id IN (SELECT cycle_id FROM poll_cycles)
