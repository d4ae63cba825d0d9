-- Every front-page id with its last lookup, and whether some lookup voids its list.
WITH listed AS (
    SELECT
        * EXCLUDE (ids),
        try_cast(unnest(ids) AS BIGINT) AS item_id,
        generate_subscripts(ids, 1)::INTEGER AS position
    FROM {{story_lists}}
),
last_tries AS (
    SELECT
        lookup_id, fetch_id, item_id, status,
        fetch_time AS "timestamp",
        CASE WHEN json_valid(body) THEN body END AS item
    FROM story_items
    QUALIFY row_number() OVER (PARTITION BY fetch_id, item_id ORDER BY lookup_id DESC) = 1
)
SELECT
    *,
    CASE WHEN json_exists(item, '$.title') THEN item ->> '$.title' ELSE '' END AS title,
    CASE WHEN json_exists(item, '$.text') THEN item ->> '$.text' ELSE '' END AS content,
    bool_or(
        lookup_id IS NOT NULL
        AND (status IS NULL OR (status = 200 AND json_type(item) IS DISTINCT FROM 'OBJECT'))
    ) OVER (PARTITION BY fetch_id) AS voided
FROM listed LEFT JOIN last_tries USING (fetch_id, item_id)
