-- The markers of the hourly rows that have both coordinates.
SELECT
    jour, heure, grp_identifiant, grp_nom AS nom, latitude, longitude,
    CASE WHEN isfinite(moyenne_disponibilite)
        THEN try_cast(round_even(moyenne_disponibilite, 0) AS BIGINT) END AS disponibilite,
    nom || ' - Places disponibles en moyenne à ' || heure || 'h:' || disponibilite AS label
FROM $input
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
