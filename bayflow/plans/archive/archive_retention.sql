SELECT
    grp_identifiant,
    date_trunc('hour', date) AS hour_start,
    if(last_day - date::DATE < 14, 'raw', 'summary') AS tier,
    count(*) AS n_rows,
    count(disponibilite) AS n_values,
    sum(disponibilite)::BIGINT AS total,
    min(disponibilite) AS lowest,
    max(disponibilite) AS highest
FROM (SELECT *, max(date::DATE) OVER () AS last_day FROM {{archive}})
GROUP BY ALL
