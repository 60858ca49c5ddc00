SELECT
    grp_identifiant,
    isodow(wall_clock)::INTEGER AS weekday,
    hour(wall_clock)::INTEGER AS local_hour,
    count(*) AS n_rows,
    count(DISTINCT wall_clock::DATE) AS n_days,
    avg(share) AS mean_percent,
    quantile_cont(share, 0.25) AS p25_percent,
    quantile_cont(share, 0.5) AS median_percent,
    quantile_cont(share, 0.75) AS p75_percent,
    avg((grp_disponible <= 0)::INTEGER) AS share_full
FROM (
    SELECT *, timezone('Europe/Paris', date) AS wall_clock, {{percent_free}} AS share
    FROM {{sized_readings(archive_readings)}}
)
GROUP BY ALL
