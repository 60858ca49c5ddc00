SELECT
    jour,
    heure,
    count(*) AS n_points,
    min(grp_identifiant) AS first_id,
    max(grp_identifiant) AS last_id,
    first(label ORDER BY grp_identifiant) AS first_label,
    min(longitude) AS west,
    min(latitude) AS south,
    max(longitude) AS east,
    max(latitude) AS north,
    try_cast(sum(disponibilite) AS BIGINT) AS total_disponibilite
FROM {{labelled_points(hourly_means)}}
WHERE {{valid_position}}
GROUP BY ALL
