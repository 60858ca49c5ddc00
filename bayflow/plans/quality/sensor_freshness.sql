SELECT
    grp_identifiant,
    date::DATE AS day,
    count(*) AS n_rows,
    count(*) - count(age) AS n_unparsed,
    count(*) FILTER (age > 900) AS n_stale,
    count(*) FILTER (age < -60) AS n_ahead,
    list(age ORDER BY age NULLS LAST)[(50 * count(age) + 99) // 100] AS median_age_s,
    list(age ORDER BY age NULLS LAST)[(95 * count(age) + 99) // 100] AS p95_age_s,
    max(age) AS max_age_s
FROM (SELECT *, date_diff('second', {{sensor_time}}, date_trunc('minute', date)) AS age FROM {{archive}})
WHERE grp_identifiant IS NOT NULL
GROUP BY 1, 2
