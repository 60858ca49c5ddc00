SELECT
    'live' AS sink, date, grp_identifiant, grp_nom, grp_statut, grp_disponible, grp_exploitation, grp_complet,
    grp_horodatage, idobj, longitude, latitude, disponibilite, dispo_pourcentage, valide
FROM {{live_winners}}
UNION ALL BY NAME
SELECT 'archive' AS sink, * FROM {{stream_archive_only}}
