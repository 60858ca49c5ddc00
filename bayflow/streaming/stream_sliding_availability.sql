SELECT
    grp_identifiant,
    time_bucket(INTERVAL 15 MINUTES, "timestamp") - to_minutes(minutes_back) AS window_start,
    count(*) AS n_messages,
    count(*) FILTER (valide) AS n_fresh,
    avg(dispo_pourcentage) AS mean_percent,
    min(dispo_pourcentage) AS lowest_percent,
    max(dispo_pourcentage) AS highest_percent
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM {{enriched_feed}})
WHERE grp_identifiant IS NOT NULL
GROUP BY ALL
