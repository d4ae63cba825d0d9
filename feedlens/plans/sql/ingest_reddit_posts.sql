SELECT fetch_id, position, source, title, content, "timestamp"
FROM {{listing_items}}
WHERE source = 'reddit' AND bad_items = 0
