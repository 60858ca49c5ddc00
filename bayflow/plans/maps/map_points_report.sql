SELECT * EXCLUDE (jour, heure) FROM {{labelled_points(hourly_means)}} WHERE jour = 27 AND heure = 10
