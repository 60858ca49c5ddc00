WITH numbered AS (
    SELECT *, count(*) FILTER (free > 0 OR date > previous_date + INTERVAL 15 MINUTES)
        OVER (PARTITION BY grp_identifiant ORDER BY date) AS episode
    FROM {{free_points}}
)
SELECT
    grp_identifiant,
    min(date) AS started_at,
    max(date) AS last_full_at,
    last(if(next_date <= date + INTERVAL 15 MINUTES, next_date, NULL) ORDER BY date) AS cleared_at,
    count(*) AS n_points,
    date_sub('minute', started_at, coalesce(cleared_at, last_full_at)) AS minutes
FROM numbered
WHERE free <= 0
GROUP BY grp_identifiant, episode
