SELECT
    jour,
    heure,
    cells_per_degree,
    floor(longitude * cells_per_degree)::INTEGER AS cell_x,
    floor(latitude * cells_per_degree)::INTEGER AS cell_y,
    count(*) AS n_facilities,
    sum(greatest(moyenne_disponibilite, 0)) AS total_free,
    first(grp_identifiant ORDER BY moyenne_disponibilite DESC, grp_identifiant) AS best_id
FROM (SELECT *, unnest([2, 16, 128]) AS cells_per_degree FROM hourly_means)
WHERE {{valid_position}} AND isfinite(moyenne_disponibilite)
GROUP BY ALL
