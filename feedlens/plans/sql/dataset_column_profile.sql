WITH parsed AS (
    SELECT dataset_url, CASE WHEN json_valid(content) THEN content END AS doc
    FROM feed_records
    WHERE source = 'public_dataset'
),
flat AS (
    SELECT *
    FROM parsed
    WHERE json_type(doc) = 'OBJECT'
        AND list_unique(json_keys(doc)) = len(json_keys(doc))
        AND list_has_all(['VARCHAR'], json_type(doc, '$.*'))
),
stripped AS (
    SELECT
        dataset_url,
        regexp_replace(entry.key, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS column_name,
        regexp_replace(entry.value ->> '$', '^[[:space:]]+|[[:space:]]+$', '', 'g') AS cell,
        CASE WHEN regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?') THEN cell::DOUBLE END AS number
    FROM flat, json_each(doc) AS entry
)
SELECT
    dataset_url,
    column_name,
    count(*) AS cells,
    count(*) FILTER (cell = '') AS empty_cells,
    count(DISTINCT nullif(cell, '')) AS distinct_values,
    count(number) AS numeric_cells,
    min(number) AS min_value,
    max(number) AS max_value,
    avg(number) AS avg_value
FROM stripped
GROUP BY ALL
