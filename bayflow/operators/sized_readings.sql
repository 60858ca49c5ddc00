-- The readings of active facilities that have a free count and a positive capacity, with percent free from 0 to 100.
SELECT *, least(greatest(100 * grp_disponible::DOUBLE / grp_exploitation, 0), 100) AS bounded_percent
FROM $input
WHERE grp_identifiant IS NOT NULL AND grp_disponible IS NOT NULL AND grp_statut > 0 AND grp_exploitation > 0
