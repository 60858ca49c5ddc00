SELECT DISTINCT grp_identifiant, {{sensor_time}} AS sensor_time, grp_statut, grp_disponible, disponibilite
FROM {{decoded_feed}}
WHERE grp_identifiant IS NOT NULL AND sensor_time IS NOT NULL
