WITH steps AS (
    SELECT *, CASE
        WHEN date <= previous_date + INTERVAL 15 MINUTES
        THEN free - lag(free) OVER (PARTITION BY grp_identifiant ORDER BY date) ELSE 0
    END AS step
    FROM (SELECT * REPLACE (greatest(free, 0) AS free) FROM {{free_points}})
)
SELECT
    grp_identifiant,
    date::DATE AS day,
    count(*) AS n_points,
    first(free ORDER BY date) AS first_free,
    last(free ORDER BY date) AS last_free,
    min(free) AS lowest_free,
    max(free) AS highest_free,
    first(date ORDER BY free, date) AS peak_at,
    sum(greatest(-step, 0))::BIGINT AS cars_in,
    sum(greatest(step, 0))::BIGINT AS cars_out
FROM steps
GROUP BY ALL
