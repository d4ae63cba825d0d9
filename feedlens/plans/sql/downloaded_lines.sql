-- Successful downloads, once each, as the lines of their stripped body.
SELECT DISTINCT
    download_id, cycle_id, url, fetch_time,
    string_split(
        regexp_replace(body, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'),
        chr(10)
    ) AS lines,
    string_split(lines[1], ',') AS header
FROM dataset_files
WHERE status NOT BETWEEN 400 AND 599 AND body IS NOT NULL
