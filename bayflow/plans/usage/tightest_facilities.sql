SELECT
    day,
    (row_number()
        OVER (PARTITION BY day ORDER BY n_full / n_points DESC, n_points DESC, grp_identifiant))::INTEGER AS place,
    grp_identifiant, n_points, n_full, n_full / n_points AS share_full
FROM (
    SELECT date::DATE AS day, grp_identifiant, count(*) AS n_points, count(*) FILTER (free <= 0) AS n_full
    FROM {{free_points}}
    GROUP BY ALL
)
WHERE n_points >= 12 AND n_full > 0
QUALIFY place <= 10
