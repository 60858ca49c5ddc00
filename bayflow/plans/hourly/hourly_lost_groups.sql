WITH claims AS MATERIALIZED {{ranked_groups(archive_readings)}}
SELECT
    lost.* EXCLUDE (moyenne_disponibilite, n_values, last_date, number, place),
    lost.moyenne_disponibilite,
    CASE WHEN lost.grp_identifiant IS NULL THEN 'no_id' WHEN lost.number IS NULL THEN 'bad_id'
        ELSE 'overwritten' END AS reason,
    winner.grp_nom AS winner_nom,
    winner.moyenne_disponibilite AS winner_mean
FROM claims lost LEFT JOIN (FROM claims WHERE place = 1) winner USING (heure, jour, number)
WHERE lost.number IS NULL OR lost.place > 1
