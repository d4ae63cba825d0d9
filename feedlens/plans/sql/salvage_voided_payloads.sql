SELECT fetch_id, position, source, title, content, "timestamp", bad_items
FROM {{listing_items}}
WHERE good AND bad_items > 0
