-- The archived readings that the live table should reflect.
SELECT * FROM {{archive}}
WHERE grp_identifiant IS NOT NULL AND grp_statut > 0
    AND date BETWEEN (SELECT min(date) FROM {{live}}) AND (SELECT max(date) FROM {{live}})
