WITH arrived AS {{decoded_feed}},
touched AS (SELECT * FROM arrived UNION ALL BY NAME SELECT * FROM {{archive}} SEMI JOIN arrived USING (heure, jour)),
winners AS {{hourly_winners(touched)}}
SELECT *, true AS refreshed FROM winners
UNION ALL BY NAME
SELECT *, false AS refreshed FROM hourly_means ANTI JOIN winners USING (heure, jour, grp_identifiant)
