WITH stored AS (SELECT *, max(date) OVER () AS as_of FROM {{live}}),
latest AS (SELECT * FROM stored QUALIFY date = max(date) OVER (PARTITION BY grp_identifiant))
SELECT
    grp_identifiant, date, grp_nom, grp_disponible, dispo_pourcentage,
    date_sub('minute', date, as_of) AS age_minutes,
    as_of <= {{sensor_time}} + INTERVAL 15 MINUTES AS fresh_now,
    grp_disponible::BIGINT - (
        SELECT s.grp_disponible FROM stored s
        WHERE s.grp_identifiant = latest.grp_identifiant
            AND s.date BETWEEN latest.date - INTERVAL 60 MINUTES AND latest.date - INTERVAL 30 MINUTES
        ORDER BY s.date DESC LIMIT 1
    ) AS trend
FROM latest
