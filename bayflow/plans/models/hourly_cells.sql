-- The cells of the completed hourly table, without their estimates.
WITH known AS (
    SELECT grp_identifiant, jour, heure, moyenne_disponibilite AS observed FROM hourly_means WHERE isfinite(observed)
),
cells AS (
    SELECT grp_identifiant, unnest((SELECT list(DISTINCT struct_pack(jour, heure)) FROM known), recursive := true)
    FROM (SELECT DISTINCT grp_identifiant FROM known)
)
SELECT *, observed IS NOT NULL AND (grp_identifiant::HUGEINT + jour + heure) % 10 = 0 AS held_out
FROM cells LEFT JOIN known USING (grp_identifiant, jour, heure)
