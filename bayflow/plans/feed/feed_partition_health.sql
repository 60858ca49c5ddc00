SELECT
    "partition",
    date_trunc('hour', "timestamp") AS hour_start,
    count(*) AS n_messages,
    coalesce(sum(octet_length(value)), 0)::BIGINT AS n_bytes,
    min("offset") AS first_offset,
    max("offset") AS last_offset,
    coalesce(sum(skipped), 0)::BIGINT AS n_skipped,
    count(*) FILTER ("timestamp" < clock) AS n_out_of_order,
    count(value) FILTER (sending > 1) AS n_resent
FROM (
    SELECT
        *,
        "offset" - lag("offset") OVER in_order - 1 AS skipped,
        max("timestamp") OVER in_order AS clock,
        row_number() OVER (PARTITION BY "timestamp", value ORDER BY "partition", "offset") AS sending
    FROM {{messages}}
    WINDOW in_order AS (PARTITION BY "partition" ORDER BY "offset")
)
GROUP BY ALL
