SELECT
    grp_identifiant, date, free,
    count(*) OVER last_hour AS n_1h,
    avg(free) OVER last_hour AS mean_1h,
    avg(free) OVER last_day AS mean_24h,
    min(free) OVER last_day AS lowest_24h,
    max(free) OVER last_day AS highest_24h
FROM {{free_points}}
WINDOW
    last_hour AS (PARTITION BY grp_identifiant ORDER BY date RANGE INTERVAL 59 MINUTES PRECEDING),
    last_day AS (PARTITION BY grp_identifiant ORDER BY date RANGE INTERVAL 1439 MINUTES PRECEDING)
