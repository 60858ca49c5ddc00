-- The archived availabilities of active facilities, by calendar hour.
SELECT grp_identifiant, date_trunc('hour', date) AS hour_start, disponibilite
FROM {{archive}}
WHERE grp_identifiant IS NOT NULL AND disponibilite IS NOT NULL AND grp_statut > 0
