WITH kept AS (
    SELECT grp_identifiant, date, grp_disponible, latitude, longitude
    FROM {{archive}}
    WHERE grp_identifiant IS NOT NULL AND grp_disponible IS NOT NULL AND grp_statut > 0 AND {{valid_position}}
    QUALIFY row_number() OVER (PARTITION BY grp_identifiant, date ORDER BY grp_disponible, latitude, longitude) = 1
),
states AS (SELECT *, lead(date) OVER (PARTITION BY grp_identifiant ORDER BY date) AS next_date FROM kept),
best AS (
    SELECT
        a.grp_identifiant, a.date,
        b.grp_identifiant AS alternative_id, {{distance}} AS distance_m, b.grp_disponible AS alternative_free
    FROM states a JOIN states b ON b.date BETWEEN a.date - INTERVAL 15 MINUTES AND a.date
    WHERE a.grp_disponible <= 0 AND b.grp_disponible >= 10 AND b.grp_identifiant <> a.grp_identifiant
        AND (b.next_date IS NULL OR b.next_date > a.date) AND distance_m <= 1000
    QUALIFY row_number() OVER (PARTITION BY a.grp_identifiant, a.date ORDER BY distance_m, alternative_id) = 1
)
SELECT grp_identifiant, date, alternative_id, distance_m, alternative_free
FROM kept LEFT JOIN best USING (grp_identifiant, date)
WHERE grp_disponible <= 0
