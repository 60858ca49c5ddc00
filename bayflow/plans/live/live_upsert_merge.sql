WITH stored AS {{live}},
incoming AS (
    SELECT
        date, grp_identifiant, grp_nom, grp_statut, grp_disponible, grp_exploitation, grp_complet,
        grp_horodatage, idobj, longitude, latitude, disponibilite, dispo_pourcentage, valide
    FROM {{live_winners}}
)
SELECT *, 'inserted' AS outcome FROM incoming ANTI JOIN stored USING (grp_identifiant, date)
UNION ALL BY NAME
SELECT *, 'replaced' AS outcome FROM incoming SEMI JOIN stored USING (grp_identifiant, date)
UNION ALL BY NAME
SELECT *, 'kept' AS outcome FROM stored ANTI JOIN incoming USING (grp_identifiant, date)
