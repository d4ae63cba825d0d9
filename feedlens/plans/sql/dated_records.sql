-- The stored records that have an event time.
SELECT *, make_timestamp(trunc("timestamp" * 1e6)::BIGINT) AS event_time
FROM feed_records
WHERE "timestamp" >= -62135596800 AND "timestamp" < 253402300800
