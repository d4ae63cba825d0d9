-- Every message with the JSON object that it begins with, its wire fields and its event time.
WITH trimmed AS (
    SELECT *, regexp_replace(value, '^[[:space:]]+', '') AS text, string_split(text, '}') AS parts
    FROM feed_messages
),
objects AS (
    SELECT *, CASE
        WHEN NOT starts_with(text, '{') THEN NULL
        WHEN json_valid(text) THEN text
        ELSE list_filter(
            [array_to_string(parts[:n], '}') || '}' FOR n IN range(1, len(parts))],
            lambda candidate: json_valid(candidate)
        )[1]
    END AS doc
    FROM trimmed
),
fields AS (
    SELECT
        message_id, topic_partition, value, text, doc,
        make_timestamp(epoch_us(arrived_at)) AS arrived_at,
        doc ->> '$.source' AS source,
        doc ->> '$.title' AS title,
        doc ->> '$.content' AS content,
        doc ->> '$.dataset_url' AS dataset_url,
        CASE WHEN json_type(doc, '$.timestamp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (doc ->> '$.timestamp')::DOUBLE END AS "timestamp",
        CASE WHEN json_type(doc, '$.producer_timestamp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (doc ->> '$.producer_timestamp')::DOUBLE END AS producer_timestamp
    FROM objects
)
SELECT
    *,
    floor(epoch(arrived_at))::BIGINT AS processing_timestamp,
    CASE WHEN "timestamp" >= -62135596800 AND "timestamp" < 253402300800
        THEN make_timestamp(trunc("timestamp" * 1e6)::BIGINT) END AS event_time
FROM fields
