WITH readings AS {{archive}},
days AS (
    SELECT grp_identifiant, date::DATE - DATE '1970-01-01' AS x, avg(bounded_percent) AS y
    FROM {{sized_readings(readings)}}
    GROUP BY ALL
)
SELECT
    grp_identifiant,
    count(*) AS n_days,
    avg(y) AS mean_percent,
    if(abs(regr_slope(y, x)) < 1e-9, 0, regr_slope(y, x)) AS slope,
    if(slope = 0, 0, regr_r2(y, x)) AS r_squared
FROM days
GROUP BY grp_identifiant
HAVING n_days >= 3
