SELECT * REPLACE (nullif(source, '') AS source) FROM feed_records
