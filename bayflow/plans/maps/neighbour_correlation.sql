WITH facilities AS (
    SELECT * FROM hourly_means
    WHERE {{valid_position}}
    QUALIFY row_number() OVER (PARTITION BY grp_identifiant ORDER BY jour DESC, heure DESC) = 1
),
pairs AS MATERIALIZED (
    SELECT a.grp_identifiant AS id_a, b.grp_identifiant AS id_b, {{distance}} AS distance_m
    FROM facilities a JOIN facilities b ON a.grp_identifiant < b.grp_identifiant
    WHERE distance_m <= 1000
),
cells AS (
    SELECT grp_identifiant AS id, jour, heure, moyenne_disponibilite AS mean FROM hourly_means WHERE isfinite(mean)
)
SELECT
    id_a, id_b, distance_m, count(*) AS n_hours,
    CASE
        WHEN min(a.mean) = max(a.mean) OR min(b.mean) = max(b.mean) THEN NULL
        WHEN abs(corr(a.mean, b.mean)) < 1e-9 THEN 0
        ELSE corr(a.mean, b.mean)
    END AS correlation
FROM pairs
JOIN cells a ON a.id = id_a
JOIN cells b ON b.id = id_b AND b.jour = a.jour AND b.heure = a.heure
GROUP BY id_a, id_b, distance_m
HAVING n_hours >= 12
