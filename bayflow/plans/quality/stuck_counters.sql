WITH marked AS (
    SELECT *, (
        free = lag(free) OVER (PARTITION BY grp_identifiant ORDER BY date)
            AND date <= previous_date + INTERVAL 15 MINUTES
    ) IS NOT TRUE AS starts_run
    FROM {{free_points}}
)
SELECT
    grp_identifiant, min(date) AS started_at, max(date) AS ended_at, free, count(*) AS n_points,
    date_sub('minute', min(date), max(date)) AS minutes
FROM (SELECT *, count_if(starts_run) OVER (PARTITION BY grp_identifiant ORDER BY date) AS run FROM marked)
GROUP BY grp_identifiant, run, free
HAVING free > 0 AND minutes >= 120
