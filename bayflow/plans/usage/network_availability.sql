WITH readings AS {{archive}},
contributions AS (
    SELECT *
    FROM (
        SELECT *, time_bucket(INTERVAL 15 MINUTES, date) + to_minutes(unnest([0, 15])) AS mark
        FROM {{sized_readings(readings)}}
    )
    WHERE mark >= date
    QUALIFY row_number()
        OVER (PARTITION BY mark, grp_identifiant ORDER BY date DESC, grp_disponible, grp_exploitation) = 1
)
SELECT
    mark,
    count(*) AS n_facilities,
    count(*) FILTER (grp_disponible <= 0) AS n_full,
    sum(greatest(grp_disponible, 0))::BIGINT AS total_free,
    sum(grp_exploitation)::BIGINT AS total_capacity,
    100 * total_free / total_capacity AS percent_free
FROM contributions
GROUP BY mark
