-- Every item of every listing, whether it is good, and how many bad items its listing has.
WITH lists AS (
    SELECT *, CASE source
        WHEN 'news_api' THEN json_extract(doc, '$.articles[*]')
        WHEN 'reddit' THEN
            [child -> '$.data' FOR child IN json_extract(doc, '$.data.children[*]')]
        WHEN 'wikipedia' THEN json_extract(doc, '$.query.recentchanges[*]')
    END AS items
    FROM {{answered_requests}}
),
numbered AS (
    SELECT
        * EXCLUDE (doc, items),
        unnest(items) AS item,
        generate_subscripts(items, 1)::INTEGER AS position,
        CASE source WHEN 'news_api' THEN '$.description' WHEN 'reddit' THEN '$.selftext'
            ELSE '$.comment' END AS content_path
    FROM lists
)
SELECT
    *,
    item ->> '$.title' AS title,
    CASE WHEN json_exists(item, content_path) THEN item ->> content_path ELSE '' END AS content,
    fetch_time AS "timestamp",
    coalesce(
        json_exists(item, '$.title') AND (source = 'wikipedia' OR json_exists(item, content_path)),
        false
    ) AS good,
    (count(*) FILTER (NOT good) OVER (PARTITION BY fetch_id))::INTEGER AS bad_items
FROM numbered
