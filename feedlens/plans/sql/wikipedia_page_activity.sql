WITH per_user AS (
    SELECT
        title,
        item ->> '$.user' AS editor,
        count(DISTINCT [content]) AS made,
        min(fetch_time) AS earliest,
        max(fetch_time) AS latest
    FROM {{listing_items}}
    WHERE source = 'wikipedia' AND bad_items = 0 AND title IS NOT NULL
    GROUP BY ALL
)
SELECT
    title,
    sum(made)::BIGINT AS edits,
    count(editor) AS editors,
    first(editor ORDER BY made DESC, editor) FILTER (editor IS NOT NULL) AS top_editor,
    min(earliest) AS first_time,
    max(latest) AS last_time
FROM per_user
GROUP BY title
