SELECT heure, grp_identifiant, moyenne_disponibilite, row_number() OVER (ORDER BY heure, grp_identifiant) AS position
FROM hourly_means
WHERE jour = 27 AND grp_nom = 'Gare Nord'
ORDER BY position
