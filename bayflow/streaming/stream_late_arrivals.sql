SELECT
    grp_identifiant,
    date_trunc('hour', "timestamp") AS hour_start,
    count(*) FILTER (NOT is_late) AS n_on_time,
    count(*) FILTER (is_late) AS n_late,
    avg(disponibilite) FILTER (NOT is_late) AS mean_on_time,
    avg(disponibilite) AS mean_all
FROM (
    SELECT *,
        "timestamp" + INTERVAL 15 MINUTES < max("timestamp")
            OVER (PARTITION BY "partition" ORDER BY "offset") AS is_late
    FROM {{decoded_feed}}
)
WHERE grp_identifiant IS NOT NULL
GROUP BY ALL
