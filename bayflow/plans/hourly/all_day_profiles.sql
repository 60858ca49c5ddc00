WITH days AS (
    SELECT
        grp_identifiant,
        jour,
        arg_max(grp_nom, heure) AS grp_nom,
        map(list(heure), list(mean)) AS means,
        count(mean)::INTEGER AS n_hours,
        first(heure ORDER BY mean, heure) FILTER (mean IS NOT NULL) AS tightest_hour,
        first(heure ORDER BY mean DESC, heure) FILTER (mean IS NOT NULL) AS emptiest_hour
    FROM (SELECT *, if(isfinite(moyenne_disponibilite), moyenne_disponibilite, NULL) AS mean FROM hourly_means)
    WHERE heure BETWEEN 0 AND 23
    GROUP BY ALL
)
SELECT
    grp_identifiant, jour, grp_nom, list_transform(range(24), lambda h: means[h::INTEGER]) AS profile,
    n_hours, tightest_hour, emptiest_hour
FROM days
