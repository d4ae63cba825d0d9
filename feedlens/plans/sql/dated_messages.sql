-- The decoded messages that have an event time.
SELECT * FROM {{decoded_messages}} WHERE event_time IS NOT NULL
