-- The records of all downloads, with their cycle.
WITH numbered AS (
    SELECT
        * EXCLUDE (lines),
        string_split(unnest(lines), ',') AS cells,
        generate_subscripts(lines, 1)::INTEGER - 1 AS position
    FROM {{downloaded_lines}}
),
named AS (
    SELECT
        * EXCLUDE (header, cells),
        unnest(header) AS name, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place
    FROM numbered
    WHERE position > 0 AND len(cells) = len(header)
),
entries AS (
    SELECT
        cycle_id, download_id, position, url, fetch_time,
        min(place) AS first_place,
        to_json(name)::VARCHAR || ':' || to_json(arg_max(cell, place))::VARCHAR AS entry
    FROM named
    GROUP BY cycle_id, download_id, position, url, fetch_time, name
)
SELECT
    cycle_id, download_id, position,
    'public_dataset' AS source,
    url AS dataset_url,
    '{' || string_agg(entry, ',' ORDER BY first_place) || '}' AS content,
    fetch_time AS "timestamp"
FROM entries
GROUP BY ALL
