-- The rows that some readings put into the hourly table.
SELECT heure, jour, number AS grp_identifiant, grp_nom, latitude, longitude, moyenne_disponibilite
FROM {{ranked_groups}}
WHERE number IS NOT NULL AND place = 1
