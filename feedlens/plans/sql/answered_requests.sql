-- Successful requests to registered endpoints, once each, with the payload if it is JSON.
SELECT DISTINCT
    fetch_id, cycle_id, url, fetch_time,
    source_type AS source,
    CASE WHEN json_valid(payload) THEN payload END AS doc
FROM api_responses JOIN feed_endpoints USING (url)
WHERE status NOT BETWEEN 400 AND 599
