SELECT
    source_id,
    fetched_at::DATE AS day,
    count(*) AS n_polls,
    count(*) FILTER (elements IS NULL) AS n_failed,
    count(*) FILTER (len(elements) = 0) AS n_empty,
    coalesce(sum(len(elements)), 0)::BIGINT AS n_records,
    count(elements) FILTER (body = previous_body) AS n_unchanged,
    max((epoch_us(fetched_at) - epoch_us(previous_time)) // 1000) AS longest_wait_ms
FROM (
    SELECT *, lag(body) OVER polls AS previous_body, lag(fetched_at) OVER polls AS previous_time
    FROM {{responses}}
    WINDOW polls AS (PARTITION BY source_id ORDER BY fetched_at, snapshot_id)
)
GROUP BY ALL
