SELECT
    grp_identifiant,
    count(*) AS n_rows,
    count(*) - count(DISTINCT reading) AS n_repeats,
    count(*) FILTER (grp_statut IS NULL OR grp_statut <= 0) AS n_inactive,
    count(*) FILTER (grp_disponible IS NULL) AS n_no_count,
    count(*) FILTER (grp_disponible < 0) AS n_negative,
    count(*) FILTER (grp_exploitation > 0 AND grp_disponible > grp_exploitation) AS n_over_capacity,
    count(*) FILTER (grp_exploitation IS NULL OR grp_exploitation <= 0) AS n_no_capacity,
    count(*) FILTER (grp_disponible <> disponibilite) AS n_counts_differ,
    count(*) FILTER (NOT {{valid_position}}) AS n_unlocated,
    count(DISTINCT grp_nom) AS n_names
FROM archive_readings reading
GROUP BY ALL
