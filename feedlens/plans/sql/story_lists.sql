-- The answered story lists that are arrays of integers, with their first 20 ids.
SELECT * EXCLUDE (doc), json_extract_string(doc, '$[*]')[:20] AS ids
FROM {{answered_requests}}
WHERE source = 'hackernews'
    AND json_type(doc) = 'ARRAY'
    AND list_has_all(['BIGINT', 'UBIGINT'], json_type(doc, '$[*]'))
