WITH requests AS (
    SELECT DISTINCT
        fetch_id, source_type, status, CASE WHEN json_valid(payload) THEN payload END AS doc
    FROM api_responses LEFT JOIN feed_endpoints USING (url)
),
walked AS (
    SELECT
        *,
        CASE source_type WHEN 'reddit' THEN '$.data' WHEN 'wikipedia' THEN '$.query'
            ELSE '$' END AS parent,
        parent || CASE source_type WHEN 'reddit' THEN '.children'
            WHEN 'wikipedia' THEN '.recentchanges' ELSE '.articles' END AS path
    FROM requests
),
given AS (SELECT fetch_id, count(*) AS records FROM {{api_records}} GROUP BY fetch_id),
sound_lists AS (
    SELECT fetch_id FROM {{story_lists}}
    EXCEPT
    SELECT fetch_id FROM {{listed_stories}} WHERE voided
)
SELECT
    fetch_id,
    source_type,
    CASE
        WHEN status IS NULL THEN 'no_reply'
        WHEN status BETWEEN 400 AND 599 THEN 'http_error'
        WHEN coalesce(source_type, '') NOT IN ('news_api', 'reddit', 'wikipedia', 'hackernews')
            THEN 'unknown_type'
        WHEN doc IS NULL THEN 'bad_json'
        WHEN given.records > 0 THEN 'ok'
        WHEN source_type = 'hackernews' THEN if(fetch_id IN (FROM sound_lists), 'empty', 'voided')
        WHEN json_type(doc) = 'OBJECT' AND NOT json_exists(doc, parent) THEN 'empty'
        WHEN json_type(doc, parent) = 'OBJECT' AND NOT json_exists(doc, path) THEN 'empty'
        WHEN json_type(doc, path) = 'ARRAY' AND json_array_length(doc, path) = 0 THEN 'empty'
        ELSE 'voided'
    END AS outcome,
    coalesce(given.records, 0) AS records
FROM walked LEFT JOIN given USING (fetch_id)
