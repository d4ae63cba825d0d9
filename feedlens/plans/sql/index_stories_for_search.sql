WITH latest AS (
    SELECT record_id, lower(title || ' ' || coalesce(content, '')) AS text
    FROM feed_records
    WHERE source <> '' AND title <> ''
    QUALIFY row_number() OVER (
        PARTITION BY source, title ORDER BY processing_timestamp DESC, record_id DESC
    ) = 1
), postings AS (
    SELECT word, record_id, count(*) AS count
    FROM latest, unnest(regexp_split_to_array(text, '[[:space:]]+')) AS t(word)
    WHERE length(word) > 3 AND word NOT IN {{common_words}}
    GROUP BY word, record_id
), measured AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY word) AS stories,
        count(DISTINCT record_id) OVER () AS n,
        sum(count) OVER (PARTITION BY record_id) / sum(count) OVER () AS share
    FROM postings
)
SELECT
    word,
    record_id,
    count,
    stories,
    ln((n + 1) / (stories + 0.5)) * 2.2 * count / (count + 0.3 + 0.9 * share * n) AS weight
FROM measured
