SELECT
    date::DATE AS day,
    grp_identifiant,
    count(*) FILTER (NOT compacted) AS n_before,
    count(*) FILTER (compacted) AS n_after,
    avg(disponibilite) FILTER (NOT compacted) AS mean_before,
    avg(disponibilite) FILTER (compacted) AS mean_after
FROM (SELECT *, false AS compacted FROM {{archive}} UNION ALL SELECT DISTINCT *, true FROM {{archive}})
GROUP BY ALL
