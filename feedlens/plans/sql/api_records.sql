-- The records of all four kinds of endpoint, with the request that gave each.
SELECT cycle_id, url, fetch_time, fetch_id, position, source, title, content, "timestamp"
FROM {{listing_items}}
WHERE bad_items = 0
UNION ALL
SELECT cycle_id, url, fetch_time, fetch_id, position, source, title, content, "timestamp"
FROM {{listed_stories}}
WHERE status = 200 AND NOT voided
