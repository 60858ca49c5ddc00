-- Each facility's mean percent free in the 24 hours of the day.
WITH readings AS {{archive}},
hours AS (
    SELECT grp_identifiant, hour(date) AS h, avg(bounded_percent) AS mean FROM {{sized_readings(readings)}} GROUP BY ALL
)
SELECT grp_identifiant, list_transform(range(24), lambda h: coalesce(means[h], overall)) AS profile
FROM (SELECT grp_identifiant, map(list(h), list(mean)) AS means, avg(mean) AS overall FROM hours GROUP BY ALL)
WHERE cardinality(means) >= 12
