SELECT fetch_id, position, source, title, content, "timestamp"
FROM {{listed_stories}}
WHERE status = 200 AND NOT voided
