SELECT
    source,
    entry.key AS field,
    CASE
        WHEN entry.type = 'VARCHAR' THEN 'string'
        WHEN entry.type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
        ELSE lower(entry.type)
    END AS json_type,
    field IN ('source', 'title', 'content', 'timestamp', 'producer_timestamp', 'dataset_url')
        AS declared,
    count(*) AS messages,
    min(arrived_at) AS first_arrival,
    max(arrived_at) AS last_arrival
FROM {{decoded_messages}}, json_each(doc) AS entry
GROUP BY ALL
