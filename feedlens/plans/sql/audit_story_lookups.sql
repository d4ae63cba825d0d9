WITH outcomes AS (
    SELECT url, fetch_id, fetch_time, CASE
        WHEN lookup_id IS NULL THEN 'not_looked_up'
        WHEN status IS NULL THEN 'no_reply'
        WHEN status <> 200 THEN 'refused'
        WHEN json_type(item) = 'OBJECT' THEN 'found'
        ELSE 'bad_body'
    END AS outcome
    FROM {{listed_stories}}
)
SELECT
    url,
    outcome,
    outcome IN ('no_reply', 'bad_body') AS voids,
    count(*) AS ids,
    count(DISTINCT fetch_id) AS lists,
    min(fetch_time) AS first_time,
    max(fetch_time) AS last_time
FROM outcomes
GROUP BY ALL
