WITH winners AS {{hourly_winners(archive_readings)}}
SELECT * FROM winners
UNION ALL BY NAME
SELECT * FROM hourly_means ANTI JOIN winners USING (heure, jour, grp_identifiant)
