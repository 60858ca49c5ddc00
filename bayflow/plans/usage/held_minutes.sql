-- Every minute for which a point is its facility's latest, up to and including the fifteenth after it.
SELECT grp_identifiant, free, age::INTEGER AS age, date + to_minutes(age) AS moment
FROM (SELECT *, unnest(range(16)) AS age FROM {{free_points}})
WHERE next_date IS NULL OR moment < next_date
