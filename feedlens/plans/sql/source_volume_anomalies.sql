WITH hours AS (
    SELECT
        known AS source,
        time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start,
        count(*) FILTER (dated.source = known) AS records
    FROM {{dated_records}} AS dated,
        unnest(['news_api', 'reddit', 'wikipedia', 'hackernews', 'public_dataset']) AS t(known)
    GROUP BY known, hour_start
)
SELECT
    *,
    median(records) OVER (PARTITION BY source, hour(hour_start)) AS usual,
    CASE WHEN records > 2 * usual + 5 THEN 'spike' WHEN usual > 2 * records + 5 THEN 'drop'
        ELSE 'normal' END AS verdict
FROM hours
