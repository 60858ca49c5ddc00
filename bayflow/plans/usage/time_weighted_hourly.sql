SELECT
    grp_identifiant,
    date_trunc('hour', moment) AS hour_start,
    count(*)::INTEGER AS covered_minutes,
    avg(greatest(free, 0)) AS mean_free,
    (count(*) FILTER (free <= 0))::INTEGER AS full_minutes
FROM {{held_minutes}}
WHERE age < 15
GROUP BY ALL
