SELECT
    "partition", "offset", date, grp_identifiant, grp_nom, grp_statut, grp_disponible, grp_exploitation, grp_complet,
    grp_horodatage, idobj, longitude, latitude, disponibilite, dispo_pourcentage, valide
FROM {{enriched_feed}}
