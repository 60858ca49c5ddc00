WITH readings AS {{decoded_feed}},
minutes AS (
    SELECT grp_identifiant, date, greatest(min(grp_disponible), 0) AS free, max(grp_exploitation) AS capacity
    FROM {{sized_readings(readings)}}
    GROUP BY ALL
),
compared AS (
    SELECT *, max(struct_pack(free, date)) OVER (
        PARTITION BY grp_identifiant ORDER BY date
        RANGE BETWEEN INTERVAL 30 MINUTES PRECEDING AND INTERVAL 1 MINUTE PRECEDING
    ) AS earlier
    FROM minutes
)
SELECT grp_identifiant, date, free, capacity, earlier.date AS earlier_date, earlier.free AS earlier_free
FROM compared
WHERE 10 * (earlier.free - free)::BIGINT >= capacity
