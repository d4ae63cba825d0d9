WITH firsts AS (
    SELECT trim(lower(title), ' ') AS headline, source, epoch_us(min(event_time)) AS micros
    FROM {{dated_records}}
    WHERE headline <> '' AND source <> ''
    GROUP BY ALL
)
SELECT
    a.source AS source_a,
    b.source AS source_b,
    count(*) AS shared,
    count(*) FILTER (a.micros < b.micros) AS a_first,
    count(*) FILTER (b.micros < a.micros) AS b_first,
    median((b.micros - a.micros) / 1e6) AS median_lead_seconds
FROM firsts AS a JOIN firsts AS b ON a.headline = b.headline AND a.source < b.source
GROUP BY ALL
