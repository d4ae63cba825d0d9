WITH steps AS (
    SELECT
        url, download_id, lines,
        lag(download_id) OVER history AS previous_download_id,
        lag(lines) OVER history AS old_lines,
        lines[1] <> old_lines[1] AS header_changed
    FROM {{downloaded_lines}}
    WINDOW history AS (PARTITION BY url ORDER BY fetch_time, download_id)
    QUALIFY previous_download_id IS NOT NULL
),
signed AS (
    SELECT download_id, unnest(lines[2:]) AS line, 1 AS sign FROM steps
    UNION ALL
    SELECT download_id, unnest(old_lines[2:]), -1 FROM steps
),
gains AS (SELECT download_id, sum(sign) AS gain FROM signed GROUP BY download_id, line)
SELECT
    url, download_id, previous_download_id, header_changed,
    sum(greatest(gain, 0))::BIGINT AS added_lines,
    sum(greatest(-gain, 0))::BIGINT AS removed_lines
FROM steps LEFT JOIN gains USING (download_id)
GROUP BY url, download_id, previous_download_id, header_changed
HAVING header_changed OR added_lines > 0 OR removed_lines > 0
