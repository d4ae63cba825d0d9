WITH requests AS (
    SELECT
        cycle_id,
        count(DISTINCT fetch_id) AS made,
        count(DISTINCT fetch_id) FILTER (coalesce(status BETWEEN 400 AND 599, true)) AS failed
    FROM api_responses
    GROUP BY cycle_id
),
days AS (
    SELECT *, epoch_us(started_at) AS micros, make_timestamp(micros)::DATE AS run_date
    FROM poll_cycles
),
gaps AS (
    SELECT
        *,
        (micros - lag(micros) OVER (PARTITION BY producer_id, run_date ORDER BY micros))
            / 1e6 AS gap
    FROM days
)
SELECT
    producer_id,
    run_date,
    count(*) AS cycles,
    median(gap) AS median_gap,
    max(gap) AS max_gap,
    count(*) FILTER (gap > 120) AS stalls,
    coalesce(sum(made), 0)::BIGINT AS requests,
    coalesce(sum(failed), 0)::BIGINT AS failed_requests
FROM gaps LEFT JOIN requests USING (cycle_id)
GROUP BY ALL
